"""Groups of documents whose word shingles overlap, found exactly.

Two sets with a Jaccard similarity of at least 0.75 differ in few shingles. The
universe of shingles is cut into segments by hash, more of them for larger
sets, so that two similar sets must agree in one whole segment, or for small
sets up to one shingle. Only sets that meet in such a segment are compared.

Equal sets count as one. Sets that meet are first compared with the best
connected set they meet; after that, only sets of different groups are. So a
large group of near copies costs about one comparison per member instead of all
pairs, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrand.llm.bytewords import LOWER, SPACED, gram_hashes, mix, ragged, span_hashes, text_slices, word_spans
from clickstrand.llm.components import connected_components, links_between_groups, written
from clickstrand.sources.tables import table_path

WORDS = 5
#: Sets below the first size are indexed by single shingles, those below the
#: second by segments and their one-deletion neighbourhoods, larger ones by segments.
SINGLE, DELETIONS = 16, 64
_SEED = np.uint64(0x2545F4914F6CDD1D)
#: Sets compared with one copy of another set.
COMPARED_AT_ONCE = 256
#: Up to this many pairs (some 50 bytes each), documents to compare are found
#: by a broadcast of their ids.
BROADCAST_PAIRS = 1_000_000
#: Numbers of 64 bits in a sketch.
SKETCH = 16
#: Documents of a slice are numbered in the upper 12 bits of a 64-bit value.
_DOC_SHIFT = np.uint64(52)
_SLICE_DOCS = 4096


def _differences(larger: np.ndarray | int):
    """Most shingles by which a set of this size differs from a similar set that isn't larger."""
    return 2 * larger // 7


@lru_cache(maxsize=1)
def size_bands() -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each band, and the number of segments of the band's
    sets. Similar sets are in the same or in neighbouring bands. For large sets
    the segments are as few, and so as telling, as leaves enough of them with
    shingles in (by six standard deviations) in every set compared there."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, starts[-1] * 4 // 3))
    segments = []
    for start, largest in zip(starts[:-2], starts[2:], strict=True):
        if start < DELETIONS:
            segments.append((_differences(largest) + 1) // 2 + 2)
            continue
        fill = 3.0
        while largest * (1 - np.exp(-fill)) / fill < _differences(largest) + 1 + 1.2 * np.sqrt(largest):
            fill -= 0.02
        segments.append(int(np.ceil(largest / fill)))
    return np.array(starts[:-2]), np.array(segments)


def _sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingles of runs of documents: ``(first, last, shingles, edges)``.
    Shingles are 52-bit hashes in ascending order within each document."""
    for begin in range(0, len(texts), _SLICE_DOCS):
        for first, last, data, offsets in text_slices(texts[begin:begin + _SLICE_DOCS]):
            starts, ends, edges = word_spans(data, offsets, SPACED)
            words = span_hashes(LOWER[data], starts, ends)
            counts = np.diff(edges)
            grams = gram_hashes(words, WORDS)
            own = ragged(edges[:-1], np.maximum(0, counts - WORDS + 1))
            doc = np.repeat(np.arange(last - first), np.maximum(0, counts - WORDS + 1))
            values = grams[own]
            short = np.flatnonzero((counts > 0) & (counts < WORDS))
            whole = [mix(gram_hashes(words[edges[i]:edges[i + 1]], int(counts[i])) + np.uint64(counts[i])) for i in short]
            doc = np.concatenate([doc, short]).astype(np.uint64)
            values = np.concatenate([values, *whole]) if whole else values
            marked = np.unique((doc << _DOC_SHIFT) | (values >> np.uint64(12)))
            # the end of the last document has no number of its own if the slice is full
            edges = np.append(np.searchsorted(marked, np.arange(last - first).astype(np.uint64) << _DOC_SHIFT), len(marked))
            yield begin + first, begin + last, marked & np.uint64((1 << 52) - 1), edges


def _set_keys(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A 63-bit name for each set, equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
    return (mix(sums[edges[1:]] - sums[edges[:-1]]) >> np.uint64(1)).astype(np.int64)


def _signatures(shingles: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the segments by which sets are found, and the set of each."""
    starts, segments = size_bands()
    sizes = np.diff(edges)
    filled = np.flatnonzero(sizes)
    band = np.searchsorted(starts, sizes[filled], "right") - 1
    found = []
    for docs, scheme in ((filled, band), (filled[band > 0], band[band > 0] - 1)):
        if not len(docs):
            continue
        counts = sizes[docs]
        tokens = shingles[ragged(edges[docs], counts)]
        row = np.repeat(np.arange(len(docs)), counts)
        seed = mix(scheme.astype(np.uint64) + _SEED)
        value = mix(tokens ^ seed[row])
        single = starts[scheme][row] < SINGLE
        found.append((value[single], docs[row[single]]))
        tokens, row, value = tokens[~single], row[~single], value[~single]
        if not len(row):
            continue
        segment = (row.astype(np.uint64) << np.uint64(40)) | ((value >> np.uint64(20)) % segments[scheme][row].astype(np.uint64))
        order = np.argsort(segment)
        segment, value, row = segment[order], value[order], row[order]
        first = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        sums = np.add.reduceat(value, first)
        place = mix((segment & np.uint64((1 << 40) - 1)) + seed[row])
        found.append((mix(sums + place[first]), docs[row[first]]))
        lengths = np.diff(np.append(first, len(segment)))
        one_less = (starts[scheme][row] < DELETIONS) & (np.repeat(lengths, lengths) > 1)
        found.append((mix(np.repeat(sums, lengths) - value + place)[one_less], docs[row[one_less]]))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def _set_names(texts: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key`` and a sketch for each document: the
    parity of its shingles in 1,024 classes. Sets differ at least as much as their sketches."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, shingles, edges in _sets(batch.column(1)):
                bits = (np.uint64(1) << (shingles & np.uint64(63))).astype(np.int64)
                part = (shingles >> np.uint64(6)) % np.uint64(SKETCH)
                sketch = []
                for i in range(SKETCH):
                    sums = np.concatenate([[0], np.bitwise_xor.accumulate(np.where(part == i, bits, 0))]) if len(bits) else np.zeros(1, np.int64)
                    sketch.append(pa.array(sums[edges[1:]] ^ sums[edges[:-1]]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(np.diff(edges)), pa.array(_set_keys(shingles, edges)), *sketch],
                    names=["doc_id", "n_shingles", "set_key", *(f"s{i}" for i in range(SKETCH))])
    return texts.mapInArrow(name, "doc_id long, n_shingles long, set_key long, " + ", ".join(f"s{i} long" for i in range(SKETCH)))


def _meetings(texts: DataFrame, buckets: int) -> DataFrame:
    """``place, key``: sets that have a segment in common, once for each company of sets."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, shingles, edges in _sets(batch.column(1)):
                signatures, docs = _signatures(shingles, edges)
                bucket = (signatures >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                low, docs = signatures[order].astype("<u4"), docs[order].astype("<u2")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1).astype(np.uint64))
                keys = _set_keys(shingles, edges).astype("<i8").tobytes()
                some = np.flatnonzero(np.diff(ends))
                yield pa.record_batch({
                    "bucket": pa.array(some, pa.int32()), "keys": pa.array([keys] * len(some), pa.binary()),
                    "signatures": pa.array([low[ends[i]:ends[i + 1]].tobytes() for i in some], pa.binary()),
                    "docs": pa.array([docs[ends[i]:ends[i + 1]].tobytes() for i in some], pa.binary())})

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        signatures = np.concatenate([np.frombuffer(x, "<u4") for x in rows["signatures"]])
        keys = np.concatenate([np.frombuffer(k, "<i8")[np.frombuffer(d, "<u2")] for k, d in zip(rows["keys"], rows["docs"], strict=True)])
        order = np.argsort(signatures, kind="stable")
        signatures, keys = signatures[order], keys[order]
        same = signatures[1:] == signatures[:-1]
        shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        signatures, keys = signatures[shared], keys[shared]
        order = np.lexsort((keys, signatures))
        signatures, keys = signatures[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (signatures[1:] != signatures[:-1]) | (keys[1:] != keys[:-1])
        signatures, keys = signatures[new], keys[new]
        first = np.flatnonzero(np.append(True, signatures[1:] != signatures[:-1])) if len(keys) else np.zeros(0, np.int64)
        lengths = np.diff(np.append(first, len(keys)))
        first, lengths = first[lengths > 1], lengths[lengths > 1]
        # segments shared by the same sets say the same: one of them is enough
        sums = np.append(np.uint64(0), np.cumsum(mix(keys.astype(np.uint64)), dtype=np.uint64))
        company, one = np.unique(mix(sums[first + lengths] - sums[first]), return_index=True)
        return pd.DataFrame({"place": np.repeat(company.view(np.int64), lengths[one]), "key": keys[ragged(first[one], lengths[one])]})

    rows = texts.mapInArrow(index, "bucket int, keys binary, signatures binary, docs binary")
    return rows.groupBy("bucket").applyInPandas(meet, "place long, key long").distinct()


def _parities(shingles: np.ndarray, size: int) -> bytes:
    """Size of a set, and the parity of its shingles in about ``size`` classes."""
    classes = max(1024, 1 << size.bit_length())
    odd = np.bincount((shingles >> np.uint64(6)).astype(np.int64) % classes, minlength=classes) & 1
    return len(shingles).to_bytes(8, "little") + np.packbits(odd.astype(np.uint8)).tobytes()


def _may_be_similar(a: bytes, b: bytes) -> bool:
    """Sets differ in at least as many shingles as their parities."""
    sizes = int.from_bytes(a[:8], "little") + int.from_bytes(b[:8], "little")
    return 7 * int(np.bitwise_count(np.frombuffer(a, np.uint8, offset=8) ^ np.frombuffer(b, np.uint8, offset=8)).sum()) <= sizes


def _are_similar(a: bytes, b: bytes) -> bool:
    common = len(np.intersect1d(np.frombuffer(a, "<i8"), np.frombuffer(b, "<i8"), assume_unique=True))
    return 100 * common >= 75 * ((len(a) + len(b)) // 8 - common)


def _similar(pairs: DataFrame, texts: DataFrame, names: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b``: set keys) whose sets are similar: first by
    parities, far shorter than the sets, then by the whole sets."""
    rough = written(_compared(pairs, texts, names, _parities, _may_be_similar), "rough-pairs")
    return _compared(rough, texts, names, lambda shingles, _: shingles.astype("<i8").tobytes(), _are_similar)


def _compared(pairs: DataFrame, texts: DataFrame, names: DataFrame, pack, keep) -> DataFrame:
    """Those of ``pairs`` for which ``keep(a, b)`` holds on what ``pack(shingles, size of b)`` gives.

    What is packed of all ``a`` goes to where their ``b`` is; a ``b`` with many
    partners is copied to several places."""
    crowd = pairs.groupBy("b").agg(F.ceil(F.count("*") / COMPARED_AT_ONCE).alias("parts"))
    holders = names.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    sizes = holders.select(F.col("set_key").alias("b"), "size")
    dealt = written(pairs.join(crowd, "b").join(sizes, "b").select("a", "b", "size", F.pmod(F.xxhash64("a"), F.col("parts")).cast("int").alias("part")), "dealt-pairs")
    trips = (dealt.select(F.col("a").alias("set_key"), F.struct("b", "size", "part", F.lit(1).alias("guest")).alias("trip"))
             .union(dealt.select(F.col("b").alias("set_key"), F.struct("b", "size", "part", F.lit(0).alias("guest")).alias("trip")).distinct())
             .groupBy("set_key").agg(F.collect_list("trip").alias("trips")))
    travellers = written(trips.join(holders, "set_key").select("doc_id", "trips"), "travellers")
    if dealt.count() <= BROADCAST_PAIRS:
        travellers = F.broadcast(travellers)  # else both sides are shuffled

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trips = batch.column(1).to_pylist()
            for first, last, shingles, edges in _sets(batch.column(0)):
                keys = _set_keys(shingles, edges).tolist()
                rows = [(t["b"], t["part"], t["guest"], keys[i], pack(shingles[edges[i]:edges[i + 1]], t["size"]))
                        for i in range(last - first) for t in trips[first + i]]
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 names=["b", "part", "guest", "a", "packed"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host = b""
        for batch in batches:
            found = []
            for b, _, guest, a, packed in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if not guest:
                    host = packed
                elif keep(packed, host):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    sent = texts.join(travellers, "doc_id").select("text", "trips").mapInArrow(send, "b long, part int, guest int, a long, packed binary")
    return sent.repartition("b", "part").sortWithinPartitions("b", "part", "guest").mapInArrow(compare, "a long, b long")


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs``.

    A document's set are its distinct runs of five lower-cased words, or all its
    words if it has fewer. Documents link when 100 * common >= 75 * all shingles;
    ``component_id`` is the smallest id reachable by links. Null and empty texts
    have no shingles and link with nothing.
    """
    texts = _texts(docs, id_col, text_col)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = written(_set_names(texts), "set-names")
    meetings = written(_meetings(texts, buckets), "set-meetings")

    def possible(a, b) -> F.Column:
        differing = sum((F.bit_count(a(f"s{i}").bitwiseXOR(b(f"s{i}"))) for i in range(SKETCH)), F.lit(0))
        sizes = a("n_shingles") + b("n_shingles")
        return (7 * differing <= sizes) & (7 * F.abs(a("n_shingles") - b("n_shingles")) <= sizes)

    sketches = names.dropDuplicates(["set_key"]).drop("doc_id").withColumnRenamed("set_key", "key")
    links = links_between_groups(meetings.join(sketches, "key"), lambda pairs: _similar(pairs, texts, names), possible)
    roots = connected_components(links).withColumnRenamed("node", "set_key")

    rooted = names.join(roots, "set_key", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_key")).alias("root"))
    least = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return ngram_groups(spark.read.parquet(table_path(data_dir, "documents")))
