"""Quality scores from a small convolutional network over raw bytes.

A text is cut into overlapping chunks of bytes that cover it from the first to
the last. Learned filters answer to every chunk, each filter's strongest answer
over the whole document is kept, and a weighted sum of these becomes one
probability. So a single bad or good passage counts wherever it stands, and no
language, tokenizer or word list is needed. A byte that ends a repeat of what
stood just before it is another input than the same byte in new text.

The network is trained in one task on a bounded sample, and only its weights
reach the driver. Scoring reads every whole text in one pass without a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstrand.llm.bytewords import ragged, text_slices
from clickstrand.llm.components import written
from clickstrand.sources.tables import table_path

#: Bounds of the training sample: documents of each label, bytes of one document
#: (longer ones are not learned from), and bytes of all documents of a label.
PER_LABEL, LONGEST, LABEL_BYTES = 2_000, 1 << 18, 8 << 20
#: A chunk has two steps of bytes and starts one step after the one before.
STEP = 8
#: Numbers that stand for a byte, and filters of the network.
WIDTH, FILTERS = 8, 48
#: A byte ends a repeat if it and the three before it also stand up to this many bytes earlier.
REACH = 32
#: Chunks whose answers are computed at once.
AT_ONCE = 1 << 14


def repeats(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each byte ends a repeat within its document."""
    out = np.zeros(len(data), bool)
    runs = np.lib.stride_tricks.sliding_window_view(data, 4).astype(np.uint32) @ (1 << np.arange(0, 32, 8, dtype=np.uint32)) \
        if len(data) >= 4 else np.empty(0, np.uint32)
    before = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    before = np.minimum(before, REACH + 3).astype(np.uint8)[3:]
    for back in range(1, min(REACH, len(runs) - 1) + 1):
        out[3 + back:] |= (runs[back:] == runs[:-back]) & (before[back:] >= back + 3)
    return out


def steps_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All documents as rows of ``STEP`` inputs, each filled up with zeros and
    followed by a row of zeros, and each document's first row (one more entry).
    An input is the byte, plus 256 if it ends a repeat."""
    lengths = np.diff(offsets)
    rows = -(-lengths // STEP) + 1
    first = np.concatenate([[0], np.cumsum(rows)])
    out = np.zeros(int(first[-1]) * STEP, np.uint16)
    out[ragged(first[:-1] * STEP, lengths)] = data + np.uint16(256) * repeats(data, offsets)
    return out.reshape(-1, STEP), first


@dataclass
class QualityModel:
    """The network's weights."""

    bytes: np.ndarray    # 512 x WIDTH
    filters: np.ndarray  # 2 x (STEP * WIDTH) x FILTERS: the chunk's first and second step
    floor: np.ndarray    # what a filter's strongest answer must exceed
    weights: np.ndarray
    bias: float

    @staticmethod
    def fresh(seed: int = 7) -> QualityModel:
        draw = np.random.default_rng(seed)
        size = STEP * WIDTH
        return QualityModel(np.tile(draw.normal(0, 1, (256, WIDTH)), (2, 1)).astype(np.float32),
                            draw.normal(0, (2 * size) ** -0.5, (2, size, FILTERS)).astype(np.float32),
                            np.zeros(FILTERS, np.float32), draw.normal(0, FILTERS ** -0.5, FILTERS).astype(np.float32), 0.0)

    @staticmethod
    def neutral() -> QualityModel:
        """A network that has learned nothing and scores every text 0.5."""
        model = QualityModel.fresh()
        model.weights = np.zeros_like(model.weights)
        return model

    def answers(self, steps: np.ndarray) -> np.ndarray:
        """Answer of every filter to every chunk; there is one chunk less than steps."""
        x = self.bytes[steps].reshape(len(steps), -1)
        return x[:-1] @ self.filters[0] + x[1:] @ self.filters[1]

    def strongest(self, steps: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The strongest answer of each filter (columns) within each document (rows)."""
        best = np.full((len(first) - 1, FILTERS), -np.inf, np.float32)
        last = np.zeros(len(steps), bool)
        last[first[1:] - 1] = True  # the zeros after a document start no chunk
        for a in range(0, len(steps) - 1, AT_ONCE):
            b = min(a + AT_ONCE, len(steps) - 1)
            answers = self.answers(steps[a:b + 1])
            answers[last[a:b]] = -np.inf
            docs = slice(np.searchsorted(first, a, "right") - 1, np.searchsorted(first, b))
            best[docs] = np.maximum(best[docs], np.maximum.reduceat(answers, np.maximum(first[docs], a) - a))
        return best

    def chance(self, best: np.ndarray) -> np.ndarray:
        """Probability of good quality from the strongest answers."""
        return 1 / (1 + np.exp(-np.clip(np.maximum(best - self.floor, 0) @ self.weights + self.bias, -30, 30)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for each text; null and empty texts get the same score."""
        out = [np.empty(0)]
        for _, _, data, offsets in text_slices(texts):
            out.append(self.chance(self.strongest(*steps_of(data, offsets))).astype(np.float64))
        return np.concatenate(out)


def train(texts: pa.Array, good: np.ndarray, passes: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Fit the network to whole texts and their labels; both labels weigh the same."""
    if not good.any() or good.all():
        return QualityModel.neutral()
    model = QualityModel.fresh(seed)
    documents = [rows[first[i]:first[i + 1]] for _, _, data, offsets in text_slices(texts)
                 for rows, first in [steps_of(data, offsets)] for i in range(len(first) - 1)]
    share = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    names = ("bytes", "filters", "floor", "weights")
    means, squares = ([np.zeros_like(getattr(model, n)) for n in names] + [0.0] for _ in range(2))
    draw = np.random.default_rng(seed)
    total = passes * -(-len(documents) // batch)
    for step in range(total):
        if step % -(-len(documents) // batch) == 0:
            order = draw.permutation(len(documents))
        own = order[step * batch % (-(-len(documents) // batch) * batch):][:batch]
        gradient = _gradient(model, [documents[i] for i in own], good[own], share[own])
        for i, g in enumerate(gradient):
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g**2
            move = rate * (1 - step / total) * (means[i] / (1 - 0.9**(step + 1))) / (np.sqrt(squares[i] / (1 - 0.99**(step + 1))) + 1e-8)
            name = (*names, "bias")[i]
            setattr(model, name, getattr(model, name) - move)
    return model


def _gradient(model: QualityModel, documents: list[np.ndarray], good: np.ndarray, share: np.ndarray) -> list:
    """Gradient of the weighted logistic loss; it reaches only the chunks with the strongest answers."""
    best, chunks = [], []
    for rows in documents:
        answers = model.answers(rows)
        top = answers.argmax(0)
        best.append(answers[top, np.arange(FILTERS)])
        chunks.append(np.stack([rows[top], rows[top + 1]]))
    best, chunks = np.array(best), np.array(chunks)  # documents x FILTERS, documents x 2 x FILTERS x STEP
    error = ((model.chance(best) - good) * share / len(good)).astype(np.float32)
    above = np.maximum(best - model.floor, 0)
    back = error[:, None] * model.weights * (above > 0)
    x = model.bytes[chunks].reshape(*chunks.shape[:3], -1)
    filters = np.einsum("df,dsfx->sxf", back, x)
    to_bytes = np.einsum("df,sxf->dsfx", back, model.filters).reshape(-1, WIDTH)
    flat = chunks.ravel()
    by_byte = np.stack([np.bincount(flat, to_bytes[:, i], 512) for i in range(WIDTH)], 1).astype(np.float32)
    return [by_byte, filters, -back.sum(0), error @ above, float(error.sum())]


def held_out(doc_id) -> F.Column:
    """Whether a document's label must not be learned from: one in three, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on labelled documents that aren't held out, within the bounds above;
    a hash of the id picks them. Without documents of both labels all scores are 0.5."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text != ''")
    sizes = texts.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size")).where(F.col("size") <= LONGEST)
    usable = written(known.join(sizes, "doc_id"), "quality-labels")
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    # every task hands on its first few only
    few = [usable.where(F.col("quality") == label).orderBy(*by_hash).limit(PER_LABEL) for label in (0, 1)]
    total = F.sum("size").over(Window.partitionBy("quality").orderBy(*by_hash))
    picked = few[0].unionByName(few[1]).withColumn("total", total).where(F.col("total") <= LABEL_BYTES).select("doc_id", "quality")
    # at most PER_LABEL documents of each label are sent around, and their texts go to one task
    sample = texts.join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "quality", "text") \
        .repartition(1).sortWithinPartitions("doc_id").select("quality", "text")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), pa.schema([("quality", pa.int32()), ("text", pa.string())]))
        model = train(rows.column(1), rows.column(0).to_numpy() == 1)
        yield pa.record_batch({"model": pa.array([pickle.dumps(vars(model))], pa.binary())})

    trained = sample.select(F.col("quality").cast("int"), "text").mapInArrow(fit, "model binary").first()
    return QualityModel(**pickle.loads(trained["model"])) if trained else QualityModel.neutral()


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``doc_id, score`` per row of ``docs``, repeated rows included; only the text is looked at.
    No rows give no rows."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(model.score(batch.column(1)))})
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = learn_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
