"""Jobs over text lines: scanning with line numbers, tokens, word and
first-token counts (final, running, top and approximate), and a file round
trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstrand.operators import text as T
from clickstrand.plans.landing import run_dir, write_table
from clickstrand.session import shared_dir
from clickstrand.sources.lines import number_lines
from clickstrand.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def text_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line with its 1-based number within its file."""
    return number_lines(_lines(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per space-separated token with its position in the line."""
    return T.tokenize(_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every word over all lines, written to a table."""
    out = run_dir(spark, "word_count", out_dir)
    return write_table(T.word_count(T.tokenize(_lines(spark, data_dir))), f"{out}/word_count")


def word_count_running(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every word occurrence with the word's running count in (seq, pos) order."""
    return T.word_count_running(T.tokenize(_lines(spark, data_dir)))


def first_token_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines per first token."""
    return T.first_token_count(_lines(spark, data_dir))


def first_token_count_running(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line with the running count of its first token in seq order."""
    return T.first_token_count_running(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three most frequent words."""
    return T.top_words(T.word_count(T.tokenize(_lines(spark, data_dir))))


def word_count_approx(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frequent words (at least 0.1% of tokens) with bounded-error counts."""
    return T.frequent_words(T.tokenize(_lines(spark, data_dir)))


def sink_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word counts to a folder, replacing earlier output, and read
    the folder back.  Running twice leaves one copy."""
    target = (out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/sink_roundtrip") + "/word_count"
    return write_table(T.word_count(T.tokenize(_lines(spark, data_dir))), target)
