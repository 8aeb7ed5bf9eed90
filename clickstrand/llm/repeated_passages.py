"""Removal of long passages that an earlier document already has.

Matching statistics - how long the text up to each word has been seen before -
come from suffix automata of the earlier documents. One automaton of a whole
corpus can't be broadcast, so it is split into shards that only hold passages
with a common anchor: the smallest hash of 20 words in a run of 50. Two
documents that share a run of 50 words have its anchor in common, so all that
can match meets in one shard. Anchors of a single document are dropped before
any text moves. Each shard streams its passages in document order, matches them
against the automaton so far and then adds what is new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrand.llm.bytewords import SPACED, gram_hashes, span_hashes, text_slices, word_spans
from clickstrand.llm.components import written
from clickstrand.sources.tables import table_path

LEAST_WORDS = 50
ANCHOR_WORDS = 20


class SuffixAutomaton:
    """Accepts every run of words of the passages added so far."""

    def __init__(self):
        self._next: list[dict] = [{}]
        self._link, self._length = [-1], [0]

    def _state(self, length: int, moves: dict, link: int) -> int:
        self._next.append(moves)
        self._length.append(length)
        self._link.append(link)
        return len(self._next) - 1

    def _split(self, state: int, word, target: int) -> int:
        """The part of ``target`` that is reached from ``state`` by ``word`` alone."""
        if self._length[target] == self._length[state] + 1:
            return target
        copy = self._state(self._length[state] + 1, dict(self._next[target]), self._link[target])
        self._link[target] = copy
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = copy
            state = self._link[state]
        return copy

    def add(self, words: list) -> None:
        at = 0
        for word in words:
            if word in self._next[at]:
                at = self._split(at, word, self._next[at][word])
                continue
            new = self._state(self._length[at] + 1, {}, 0)
            state = at
            while state >= 0 and word not in self._next[state]:
                self._next[state][word] = new
                state = self._link[state]
            if state >= 0:
                self._link[new] = self._split(state, word, self._next[state][word])
            at = new

    def match(self, words: list) -> np.ndarray:
        """For each word, the length of the longest run ending there that was added before."""
        at = length = 0
        out = np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            while at and word not in self._next[at]:
                at = self._link[at]
                length = self._length[at]
            if word in self._next[at]:
                at, length = self._next[at][word], length + 1
            out[i] = length
        return out


def _passages(texts: pa.Array, least: int) -> Iterator[tuple]:
    """Stretches of word runs with one anchor: ``(first row, anchors, rows, from, to, data, starts, ends)``.
    ``from`` and ``to`` (exclusive) are word numbers within the slice; a stretch
    holds every run of ``least`` words that has this anchor there."""
    width = least - ANCHOR_WORDS + 1
    for first, last, data, offsets in text_slices(texts):
        starts, ends, edges = word_spans(data, offsets, SPACED)
        grams = gram_hashes(span_hashes(data, starts, ends), ANCHOR_WORDS)
        runs = max(0, len(starts) - least + 1)
        smallest, have = grams, 1
        while have < width:  # minimum of the next ``have`` values, doubled until it spans the run
            step = min(have, width - have)
            smallest = np.minimum(smallest[:len(smallest) - step], smallest[step:]) if len(smallest) > step else smallest[:0]
            have += step
        smallest = smallest[:runs]
        row = np.searchsorted(edges, np.arange(runs), "right") - 1
        inside = np.arange(runs) + least <= edges[row + 1] if runs else np.zeros(0, bool)
        at = np.flatnonzero(inside)
        new = np.ones(len(at), bool)
        new[1:] = (smallest[at[1:]] != smallest[at[:-1]]) | (row[at[1:]] != row[at[:-1]])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(at)) - 1
        yield first, last, smallest[at[begin]].astype(np.int64), row[at[begin]], at[begin], at[end] + least if len(at) else at, data, starts, ends, edges


def _anchors(texts: DataFrame, least: int) -> DataFrame:
    """``anchor, doc_id``: once for each document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, anchors, rows, *_ in _passages(batch.column(1), least):
                order = np.lexsort((anchors, rows))
                anchors, rows = anchors[order], rows[order]
                new = np.ones(len(rows), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(anchors[new]), batch.column(0).take(pa.array(rows[new] + first))], names=["anchor", "doc_id"])
    return texts.mapInArrow(find, "anchor long, doc_id long")


def _shared_passages(texts: DataFrame, shared: DataFrame, least: int) -> DataFrame:
    """``anchor, doc_id, start, words``: the stretches of all shared anchors. ``shared`` has the anchors of each document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2)
            flat, sizes = wanted.flatten().to_numpy(zero_copy_only=False), np.diff(wanted.offsets.to_numpy())
            names = np.stack([np.repeat(np.arange(len(sizes)), sizes), flat], axis=1).astype(np.int64)
            names = np.sort(np.ascontiguousarray(names).view([("row", np.int64), ("anchor", np.int64)]).ravel())
            for first, _, anchors, rows, begin, end, data, starts, ends, edges in _passages(batch.column(1), least):
                own = np.ascontiguousarray(np.stack([rows + first, anchors], axis=1)).view([("row", np.int64), ("anchor", np.int64)]).ravel()
                at = np.minimum(np.searchsorted(names, own), len(names) - 1)
                keep = np.flatnonzero(names[at] == own) if len(names) else at[:0]
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[keep]), batch.column(0).take(pa.array(rows[keep] + first)), pa.array(begin[keep] - edges[rows[keep]]),
                     pa.array([b" ".join(raw[a:b].split()) for a, b in zip(starts[begin[keep]], ends[end[keep] - 1], strict=True)], pa.binary())],
                    names=["anchor", "doc_id", "start", "words"])
    return (texts.join(shared, "doc_id").select("doc_id", "text", "anchors")
            .mapInArrow(cut, "anchor long, doc_id long, start long, words binary"))


def _repeats(passages: DataFrame, least: int) -> DataFrame:
    """``doc_id, start, end``: word stretches covered by runs that an earlier document has."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = doc = automaton = None
        seen: set[bytes] = set()  # passages of earlier documents, whole
        waiting: list[bytes] = []  # of them, those not yet in the automaton
        own: list[bytes] = []  # passages of the current document
        for batch in batches:
            out: list[tuple] = []
            for name, number, start, words in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if name != anchor:
                    anchor, doc, automaton, seen, waiting, own = name, number, SuffixAutomaton(), set(), [], []
                elif number != doc:
                    fresh = [x for x in dict.fromkeys(own) if x not in seen]
                    seen.update(fresh)
                    waiting.extend(fresh)
                    doc, own = number, []
                own.append(words)
                if words in seen:
                    out.append((number, start, start + words.count(b" ") + 1))
                elif seen:
                    for x in waiting:
                        automaton.add(x.split(b" "))
                    waiting = []
                    hits = np.flatnonzero(automaton.match(words.split(b" ")) >= least)
                    if len(hits):
                        cuts = np.flatnonzero(np.diff(hits) > 1)
                        out.extend((number, start + int(a) - least + 1, start + int(b) + 1)
                                   for a, b in zip(hits[np.append(0, cuts + 1)], hits[np.append(cuts, -1)], strict=True))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], names=["doc_id", "start", "end"])
    ordered = passages.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return ordered.mapInArrow(scan, "doc_id long, start long, end long")


def remove_repeated_passages(docs: DataFrame, least: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, removed, text`` for every row of ``docs``.

    Words are runs of anything but ASCII white space. A word goes if a run of
    ``least`` words around it also occurs in a document with a smaller id, judged
    on the texts as they came. ``removed`` are the stretches taken out (word
    numbers ``start`` and ``end``), ``text`` the other words joined by one space.
    Null and empty texts have no words. Rows with the same id are the same
    document and don't repeat each other; rows without id keep all words.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    anchors = written(_anchors(texts.where("doc_id IS NOT NULL"), least), "anchors")
    several = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor")
    shared = anchors.join(several, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))  # of one document
    repeats = written(_repeats(_shared_passages(texts, shared, least), least), "repeats")
    spans = repeats.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = (text.as_py() or "").encode().split()
                merged: list[dict] = []
                for span in spans or []:
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(dict(span))
                counts.append(len(words))
                removed.append(merged)
                for span in reversed(merged):
                    del words[span["start"]:span["end"]]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.string())],
                                             names=["doc_id", "n_words", "removed", "text"])
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents``, with a checksum of the kept words."""
    cleaned = remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    taken = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return cleaned.select("doc_id", "n_words", taken.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
