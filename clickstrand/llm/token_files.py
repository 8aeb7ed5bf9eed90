"""Token ids as binary blocks with Elias-Fano coded document boundaries.

A corpus is a table of blocks in ascending document order. A block holds one
concatenated id array, and the places where documents start in it as an
Elias-Fano code: the low bits of every boundary side by side, and the high bits
in unary, about two bits plus the low bits for each document instead of a
64-bit offset. Sampled positions of the set bits answer ``start of document i``
without decoding the rest. Spark writes and commits the files, so any store it
knows will do and a lost executor leaves no half-written block behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstrand.llm.bytewords import text_slices
from clickstrand.llm.token_ids import encoder, tokenizer_path
from clickstrand.session import fresh_dir
from clickstrand.sources.tables import table_path

#: A block closes once it holds this many ids; one longer document is kept whole.
BLOCK_IDS = 1 << 20
#: Every so many set bits, the select structure stores a position.
SAMPLE = 64

BLOCK = ("shard int, block int, n_docs long, n_ids long, id_bytes int, low_bits int, doc_ids array<long>, "
         "low binary, high binary, samples binary, ids binary")


def encode_boundaries(starts: np.ndarray) -> dict:
    """Elias-Fano code of ascending numbers from 0; the last one is the largest."""
    count, top = len(starts), int(starts[-1])
    low_bits = max(0, (top // count).bit_length() - 1)
    low = ((starts[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8).ravel()
    ones = (starts >> low_bits) + np.arange(count)
    high = np.zeros(int(ones[-1]) + 1, np.uint8)
    high[ones] = 1
    return {"low_bits": low_bits, "low": np.packbits(low, bitorder="little").tobytes(),
            "high": np.packbits(high, bitorder="little").tobytes(), "samples": ones[::SAMPLE].astype("<u4").tobytes()}


class Boundaries:
    """Reads document starts out of a block's Elias-Fano code."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self._low_bits, self._low = low_bits, np.frombuffer(low, np.uint8)
        self._high, self._samples = np.frombuffer(high, np.uint8), np.frombuffer(samples, "<u4")

    def select(self, first: int, count: int = 1) -> np.ndarray:
        """Starts number ``first`` to ``first + count - 1``."""
        begin = int(self._samples[first // SAMPLE])
        after = (first + count - 1) // SAMPLE + 1
        end = int(self._samples[after]) if after < len(self._samples) else 8 * len(self._high)
        bits = np.unpackbits(self._high[begin // 8:end // 8 + 1], bitorder="little")
        bits[:begin % 8] = 0
        ones = np.flatnonzero(bits)[first % SAMPLE:][:count] + begin // 8 * 8
        index = np.arange(first, first + count)
        at = (index[:, None] * self._low_bits + np.arange(self._low_bits)).astype(np.int64)
        low = ((self._low[at >> 3] >> (at & 7)) & 1).astype(np.int64) << np.arange(self._low_bits)
        return ((ones - index) << self._low_bits) + low.sum(axis=1, dtype=np.int64)


def _id_bytes(tokenizer: str, end_id: int) -> int:
    return 2 if max(encoder(tokenizer).size, end_id + 1) <= 1 << 16 else 4


def write_token_blocks(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2,
                       id_col: str = "doc_id", text_col: str = "text", special_tokens: bool = True) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to the new
    folder ``path`` in ascending order of ``id_col``.

    Null and empty texts hold only ``end_id``. Rows without an id come first,
    and repeated rows are kept. An empty table gives a folder without blocks.
    Without ``special_tokens``, a special token's string inside a text is ordinary text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = TaskContext.get().partitionId(), 0
        width = _id_bytes(tokenizer, end_id)
        keys, parts, lengths, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal number, held
            starts = np.concatenate([[0], np.cumsum(lengths)])
            row = {"shard": shard, "block": number, "n_docs": len(keys), "n_ids": int(starts[-1]), "id_bytes": width,
                   "doc_ids": list(keys), "ids": b"".join(parts), **encode_boundaries(starts)}
            number, held = number + 1, 0
            for x in (keys, parts, lengths):
                x.clear()
            schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64()),
                                ("id_bytes", pa.int32()), ("low_bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                                ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary()), ("ids", pa.binary())])
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, last, data, offsets in text_slices(batch.column(1)):
                ids, before = encoder(tokenizer, special_tokens).encode(data, offsets)
                for i in range(last - first):
                    own = np.append(ids[before[i]:before[i + 1]], np.uint32(end_id))
                    keys.append(names[first + i])
                    parts.append(own.astype(f"<u{width}").tobytes())
                    lengths.append(len(own))
                    held += len(own)
                    if held >= BLOCK_IDS:
                        yield block()
        if keys:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, BLOCK)
     .write.option("compression", "zstd").parquet(path))


def read_documents(blocks: DataFrame) -> DataFrame:
    """One row per document of written blocks: ``doc_id, start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts = Boundaries(row["low_bits"], row["low"], row["high"], row["samples"]).select(0, row["n_docs"] + 1)
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                yield pa.record_batch({
                    "shard": pa.array([row["shard"]] * row["n_docs"], pa.int32()), "block": pa.array([row["block"]] * row["n_docs"], pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "local": pa.array(starts[:-1]), "n_tokens": pa.array(np.diff(starts)),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())})
    return blocks.mapInArrow(decode, "shard int, block int, doc_id long, local long, n_tokens long, ids binary")


def block_starts(blocks: DataFrame) -> DataFrame:
    """Ids before each block: one short row per block of a million ids."""
    before = Window.orderBy("shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("shard", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` as token blocks, read them back, and return each
    document's place, length and checksum."""
    path = f"{fresh_dir(spark, 'token-blocks')}/blocks"
    write_token_blocks(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_path("byte_bpe_50k.json"), path)
    blocks = spark.read.parquet(path)
    docs = read_documents(blocks).select("shard", "block", "doc_id", "local", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return docs.join(block_starts(blocks), ["shard", "block"]).select(
        "doc_id", (F.col("before") + F.col("local")).alias("start"), "n_tokens", "ids_crc32")
