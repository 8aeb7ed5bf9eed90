"""Toxicity scores from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: only toxic labels are trusted. The
loss that unlabelled text would add as "not toxic" is corrected by the share
of toxic documents hidden in it, and the corrected part may not fall below
zero, which keeps a flexible model from learning the positives by heart.

The model is small and trained once on a bounded sample; scoring reads every
whole text in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrand.llm.bytewords import LOWER, text_slices
from clickstrand.llm.components import written
from clickstrand.sources.tables import table_path

#: Bounds of the training sample: confirmed toxic documents, and documents
#: taken whatever their label.
POSITIVES, UNLABELLED = 4_000, 12_000
#: Features of the model, chosen among all hashed character sequences.
FEATURES = 1_024
#: Standard errors by which a feature must be more frequent among toxic documents.
LEAST_EXCESS = 5
#: Strength of the penalty on large weights; it weighs less with more examples.
PENALTY = 0.3
#: Steps of gradient descent.
STEPS = 300
GRAM, BUCKETS_LOG2 = 5, 20

#: ASCII letters in lower case and bytes beyond ASCII stay; all else is a space.
_FOLD = np.array([LOWER[b] if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)], np.uint8)


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all runs of five bytes within a document, and their positions."""
    if len(data) < GRAM:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    folded = _FOLD[data].astype(np.uint64)
    size = len(data) - GRAM + 1
    codes = folded[:size].copy()
    for i in range(1, GRAM):
        codes = (codes << np.uint64(8)) | folded[i:i + size]
    buckets = (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKETS_LOG2)
    inside = np.ones(len(data) + GRAM, bool)
    for i in range(1, GRAM):
        inside[np.maximum(offsets[1:] - i, 0)] = False
    at = np.flatnonzero(inside[:size])
    return buckets[at].astype(np.int64), at


def _document_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct buckets of each document, and how often each occurs."""
    for first, last, data, offsets in text_slices(texts):
        buckets, at = gram_buckets(data, offsets)
        edges = np.searchsorted(at, offsets)
        for i in range(last - first):
            own, times = np.unique(buckets[edges[i]:edges[i + 1]], return_counts=True)
            yield own.astype(np.int32), times.astype(np.int32)


@dataclass
class ToxicityModel:
    """A linear model over the counts of chosen character sequences."""

    chosen: np.ndarray  # bucket of each feature
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic for each text; null and empty texts get the same low score."""
        table = np.full(1 << BUCKETS_LOG2, -1, np.int32)
        table[self.chosen] = np.arange(len(self.chosen))
        out = [np.empty(0)]
        for first, last, data, offsets in text_slices(texts):
            buckets, at = gram_buckets(data, offsets)
            feature = table[buckets]
            hit = np.flatnonzero(feature >= 0)
            doc = np.searchsorted(offsets, at[hit], "right") - 1
            pairs, times = np.unique(doc * len(self.chosen) + feature[hit], return_counts=True)
            doc, feature = np.divmod(pairs, max(1, len(self.chosen)))
            sums = np.bincount(doc, self.weights[feature] * np.log2(1 + times), last - first)
            out.append(1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30))))
        return np.concatenate(out)


def excess(toxic, unlabelled, of_toxic: int, of_unlabelled: int):
    """By how many standard errors a sequence that occurs in ``toxic`` and ``unlabelled`` documents is
    more frequent among the toxic ones; for numbers and columns alike."""
    share, usual = toxic / max(1, of_toxic), unlabelled / max(1, of_unlabelled)
    return (share - usual) / ((usual + 1 / max(1, of_unlabelled)) / max(1, of_toxic)) ** 0.5


def feature_rows(texts: pa.Array, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of each document, as places in ``chosen`` (ascending buckets), and their values."""
    table = np.full(1 << BUCKETS_LOG2, -1, np.int32)
    table[chosen] = np.arange(len(chosen))
    for buckets, times in _document_buckets(texts):
        feature = table[buckets]
        yield feature[feature >= 0], np.log2(1 + times[feature >= 0]).astype(np.float32)


def _fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk with logistic loss by Adam on all rows."""
    weights, bias = np.zeros(positive.shape[1]), -2.0
    if not len(positive) or not len(unlabelled):
        return weights, bias
    means, squares = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ weights.astype(np.float32) + bias, -30, 30)))
    loss = lambda p: -np.log(np.maximum(1 - p, 1e-12))  # of calling a document toxic with probability p when it isn't
    for step in range(1, steps + 1):
        p, u = chance(positive), chance(unlabelled)
        hidden = prior / len(positive)
        rest = loss(u).mean() - prior * loss(p).mean()
        gradient_u, gradient_p = u / len(unlabelled), -hidden * p
        if rest < 0:  # step back from a negative risk instead of following it
            gradient_u, gradient_p = -gradient_u, -gradient_p
        else:
            gradient_p = gradient_p + hidden * (p - 1)
        gradient = np.append(gradient_p.astype(np.float32) @ positive + gradient_u.astype(np.float32) @ unlabelled,
                             gradient_p.sum() + gradient_u.sum())
        gradient[:-1] += PENALTY / len(positive) * weights
        means = 0.9 * means + 0.1 * gradient
        squares = 0.99 * squares + 0.01 * gradient**2
        move = 0.1 * (means / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def held_out(doc_id) -> F.Column:
    """Whether a document's label must not be learned from: one in five, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and unlabelled documents of a partition each bucket occurs."""
    seen = np.zeros((2, 1 << BUCKETS_LOG2), np.int64)
    for batch in batches:
        for toxic, (buckets, _) in zip(batch.column(0).to_pylist(), _document_buckets(batch.column(1)), strict=True):
            seen[int(toxic), buckets] += 1
    found = np.flatnonzero(seen.any(0))
    yield pa.record_batch({"bucket": pa.array(found), "toxic": pa.array(seen[1, found]), "unlabelled": pa.array(seen[0, found])})


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the documents that aren't held out. The share of toxic documents
    comes from all usable labels; the texts are samples of at most ``POSITIVES``
    and ``UNLABELLED`` documents, picked by a hash of the id.

    Tasks read the texts and count sequences. Only the chosen features and the
    documents' values for them reach the driver, never a text."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    texts = docs.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("text").cast("string").alias("text"))

    def picked(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        return ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", F.lit(toxic).alias("toxic"))

    ids = picked(known.where("toxic = 1"), POSITIVES, True).unionByName(picked(texts, UNLABELLED, False))
    # the ids are few and can be sent around; the texts stay spread over tasks
    sample = written(texts.join(F.broadcast(ids), "doc_id").repartition("doc_id").select("toxic", "text"), "toxicity-sample")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    counts = sample.mapInArrow(_frequencies, "bucket long, toxic long, unlabelled long").groupBy("bucket") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
    more = excess(F.col("toxic"), F.col("unlabelled"), sizes.get(True, 0), sizes.get(False, 0))
    best = counts.select("bucket", more.alias("excess")).where(F.col("excess") > LEAST_EXCESS).orderBy(F.desc("excess"), "bucket").limit(FEATURES)
    chosen = np.array(sorted(r["bucket"] for r in best.collect()), np.int64)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [*feature_rows(batch.column(1), chosen)]
            yield pa.record_batch({"toxic": batch.column(0), "features": pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                                   "values": pa.array([r[1] for r in rows], pa.list_(pa.float32()))})

    found = sample.mapInArrow(values, "toxic boolean, features array<int>, values array<float>").toArrow().combine_chunks()
    toxic = found["toxic"].to_numpy()
    matrix = np.zeros((len(toxic), len(chosen)), np.float32)
    rows = np.repeat(np.arange(len(toxic)), pc.list_value_length(found["features"]).to_numpy())
    matrix[rows, pc.list_flatten(found["features"]).to_numpy()] = pc.list_flatten(found["values"]).to_numpy()
    return ToxicityModel(chosen, *_fit(matrix[toxic], matrix[~toxic], min(0.9, max(0.001, prior or 0.0)), STEPS))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``doc_id, score`` per row of ``docs``, repeated rows included; only the text is looked at.
    No rows give no rows."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(model.score(batch.column(1)))})
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = learn_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
