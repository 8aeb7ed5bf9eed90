"""Word and first-token counts over text lines (tokens split on U+0020 only)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstrand.functions.text import first_token, line_tokens
from clickstrand.operators.prefix import DEFAULT_BUCKET_WIDTH, running_sums
from clickstrand.session import shared_dir


def tokenize(lines: DataFrame, text: str = "value") -> DataFrame:
    """One row per token: ``seq, pos, token`` (``pos`` is 0-based)."""
    return lines.select("seq", F.posexplode(line_tokens(F.col(text))).alias("pos", "token"))


def word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct token (exact string comparison)."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def word_count_running(tokens: DataFrame, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every token with its word's running count along (seq, pos)."""
    words = tokens.select("seq", "pos", F.col("token").alias("word"))
    return running_sums(words, ["word"], ["seq", "pos"], {"n": F.lit(1).cast("bigint")}, width) \
        .select("seq", "pos", "word", "n")


def first_tokens(lines: DataFrame, text: str = "value") -> DataFrame:
    return lines.select("seq", first_token(F.col(text)).alias("token"))


def first_token_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """Lines per first token."""
    return first_tokens(lines, text).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def first_token_count_running(lines: DataFrame, text: str = "value",
                              width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every line with the running count of its first token along seq."""
    return running_sums(first_tokens(lines, text), ["token"], ["seq"],
                        {"n": F.lit(1).cast("bigint")}, width).select("seq", "token", "n")


def top_words(counts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent words, ties to the smaller word; ``rank_no`` from 0.

    ``orderBy(...).limit(n)`` plans as a distributed take-ordered: each task
    keeps its own top ``n`` and only those reach the final merge.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select((F.row_number().over(w) - 1).cast("int").alias("rank_no"), "word", "n")


# --- frequent words in bounded memory -------------------------------------------------

def _misra_gries(counts: pd.Series, capacity: int) -> tuple[pd.Series, int]:
    """Reduce a count summary to at most ``capacity`` entries by subtracting the
    (capacity+1)-th largest count from all of them (Misra-Gries merge step).
    Returns the summary and the amount subtracted."""
    if len(counts) <= capacity:
        return counts, 0
    cut = int(counts.nlargest(capacity + 1).iloc[-1])
    reduced = counts - cut
    return reduced[reduced > 0], cut


def _summaries(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        cut_sum = 0
        for batch in batches:
            total += len(batch)
            summary = summary.add(batch["token"].value_counts(sort=False), fill_value=0).astype("int64")
            summary, cut = _misra_gries(summary, capacity)
            cut_sum += cut
        out = pd.DataFrame({"word": summary.index.astype(object), "c": summary.values.astype("int64")})
        out["tokens"] = 0
        out["cut"] = 0
        meta = pd.DataFrame({"word": [None], "c": [0], "tokens": [total], "cut": [cut_sum]})
        yield pd.concat([out, meta], ignore_index=True)
    return run


def frequent_words(tokens: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Words whose count is at least ``support`` of all tokens ``T``, with an
    upper estimate ``n_approx`` in ``[n, n + error * T]``, from mergeable
    Misra-Gries summaries (Agarwal et al., "Mergeable Summaries", PODS 2012).

    Every task keeps at most ``k = ceil(1/error)`` counters while it streams its
    tokens, whatever the vocabulary size, and records how much its reductions
    subtracted (``D_p <= T_p / (k + 1)``).  Summing the per-task counters of a
    word undercounts it by at most ``D = sum(D_p) <= T / (k + 1)``, so
    ``n_approx = c + D`` lies in ``[n, n + error * T]``.  Any word with
    ``n >= support * T`` has ``n_approx >= support * T`` and is listed, and a
    listed word has ``n >= (support - error) * T``.
    """
    capacity = math.ceil(1.0 / error)
    shared_dir(tokens.sparkSession)  # makes sure a checkpoint folder is set
    schema = "word string, c long, tokens long, cut long"
    # checkpoint: the summaries are computed once, stored in the shared
    # checkpoint folder, and survive the loss of an executor
    parts = tokens.select("token").mapInPandas(_summaries(capacity), schema).checkpoint()
    meta = parts.where(F.col("word").isNull()).agg(
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("T"),
        F.coalesce(F.sum("cut"), F.lit(0)).alias("D")).first()
    total, bound = int(meta["T"]), int(meta["D"])
    merged = parts.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("c").alias("c"))
    n_approx = (F.col("c") + F.lit(bound)).cast("bigint")
    return (merged.where(n_approx >= F.lit(support * total))
            .select("word", n_approx.alias("n_approx")))
