"""Packing documents into training sequences of a fixed length.

Every task packs its own documents in one pass with a bounded number of open
sequences, so nothing is shuffled and memory doesn't grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrand.llm.bytewords import text_slices
from clickstrand.llm.token_ids import encoder, tokenizer_path
from clickstrand.sources.tables import table_path

#: Open sequences of a task; each holds at most one sequence of ids.
OPEN_SEQUENCES = 1024

PACKED = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


class BestFit:
    """Online best fit over sequences of ``size`` with at most ``limit`` open.

    A bitset keyed by free space finds the fullest open sequence that still
    takes a piece. When one too many is open, the fullest closes first.
    """

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self._free = 0  # bit f is set while an open sequence has f places left
        self._open: dict[int, list[list]] = {}
        self._count = 0

    def _put(self, pieces: list, free: int) -> None:
        self._open.setdefault(free, []).append(pieces)
        self._free |= 1 << free
        self._count += 1

    def _take(self, least: int) -> tuple[list, int] | None:
        """Remove the fullest open sequence with at least ``least`` free places."""
        fitting = self._free >> least
        if not fitting:
            return None
        free = (fitting & -fitting).bit_length() - 1 + least
        pieces = self._open[free].pop()
        if not self._open[free]:
            self._free ^= 1 << free
        self._count -= 1
        return pieces, free

    def add(self, pieces: list, length: int) -> list | None:
        """Place ``pieces`` (together ``length`` long); return a sequence that closed."""
        found = self._take(length)
        into, free = found if found else ([], self.size)
        into.extend(pieces)
        if free == length:
            return into
        self._put(into, free - length)
        return self._take(0)[0] if self._count > self.limit else None

    def close(self) -> Iterator[list]:
        """Close all. Sequences that are less than full share places first, the longest first."""
        rest = BestFit(self.size, self._count)
        for free in sorted(self._open):
            for pieces in self._open[free]:
                if done := rest.add(pieces, self.size - free):
                    yield done
        for own in rest._open.values():
            yield from own


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1,
                   open_sequences: int = OPEN_SEQUENCES, id_col: str = "doc_id", text_col: str = "text",
                   special_tokens: bool = True) -> DataFrame:
    """Pack whole texts, each followed by ``end_id``, into sequences of at most
    ``length`` ids. Only longer documents are cut; all their pieces but the last
    fill a sequence.

    One row per piece: ``doc_id, piece, start`` (ids of the document before it),
    ``length, sequence_id, offset`` (its place there, without gaps) and ``ids``
    (little-endian unsigned 32-bit). Null and empty texts are one ``end_id``;
    repeated rows are packed as often as they come; an empty table gives no rows.
    Without ``special_tokens``, a special token's string inside a text is ordinary text.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        bins = BestFit(length, open_sequences)

        def rows(sequences: list[list]) -> pa.RecordBatch:
            nonlocal number
            out: list[tuple] = []
            for sequence in sequences:
                place = 0
                for doc, piece, ids in sequence:
                    out.append((doc, piece, piece * length, len(ids), number, place, ids.tobytes()))
                    place += len(ids)
                number += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"]
            return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)], names)

        for batch in batches:
            docs_ids = batch.column(0).to_pylist()
            for first, last, data, offsets in text_slices(batch.column(1)):
                ids, before = encoder(tokenizer, special_tokens).encode(data, offsets)
                done = []
                for i in range(last - first):
                    own = np.append(ids[before[i]:before[i + 1]], np.uint32(end_id))
                    for piece, at in enumerate(range(0, len(own), length)):
                        part = own[at:at + length]
                        if closed := bins.add([(docs_ids[first + i], piece, part)], len(part)):
                            done.append(closed)
                if done:
                    yield rows(done)
        left = list(bins.close())
        for i in range(0, len(left), 256):
            yield rows(left[i:i + 256])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pack, PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in sequences of 4,096 ids, with a checksum of each piece."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    packed = pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
