"""How long documents are in tokens, and what every context limit would keep.

One pass counts the tokens of each whole text; only the histogram of lengths
(one row per distinct length) is shuffled. Suffix sums over it answer totals,
quantiles and truncated totals for any limit without another pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstrand.llm.bytewords import text_slices
from clickstrand.llm.token_ids import encoder, tokenizer_path
from clickstrand.sources.tables import table_path


def token_lengths(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """One row ``n_tokens`` per document. Null and empty texts have 0 tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                yield pa.record_batch({"n_tokens": pa.array(encoder(tokenizer).count(data, offsets))})
    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "n_tokens long")


def length_histogram(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """One row per distinct document length:

    * ``n_tokens``, ``n_docs``: the length and how many documents have it;
    * ``docs_at_least``, ``tokens_at_least``: documents of this length or more, and their tokens;
    * ``tokens_if_truncated``: tokens left when every document is cut at this length;
    * ``docs_share_at_most``: share of documents that fit whole into this length.

    A limit between two lengths keeps what the suffix sums of the next longer
    length say (see ``truncated_total``). An empty table gives no rows.
    """
    counts = token_lengths(docs, tokenizer, text_col).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    longer = Window.orderBy(F.desc("n_tokens"))  # distinct lengths only, never documents
    total = Window.partitionBy()
    tokens = F.col("n_docs") * F.col("n_tokens")
    sums = counts.select(
        "n_tokens", "n_docs",
        F.sum("n_docs").over(longer).alias("docs_at_least"), F.sum(tokens).over(longer).alias("tokens_at_least"),
        F.sum("n_docs").over(total).alias("docs"), F.sum(tokens).over(total).alias("tokens"))
    return sums.select(
        "n_tokens", "n_docs", "docs_at_least", "tokens_at_least",
        (F.col("tokens") - F.col("tokens_at_least") + F.col("docs_at_least") * F.col("n_tokens")).alias("tokens_if_truncated"),
        ((F.col("docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("docs")).alias("docs_share_at_most"))


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row ``n_truncated, tokens_kept``: documents longer than ``limit`` and
    the tokens left when every document is cut there."""
    longer = F.col("n_tokens") > limit
    return histogram.agg(
        F.coalesce(F.sum(F.when(longer, F.col("n_docs"))), F.lit(0)).alias("n_truncated"),
        F.coalesce(F.sum(F.col("n_docs") * F.least(F.col("n_tokens"), F.lit(limit))), F.lit(0)).alias("tokens_kept"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """One row ``n_tokens``: the smallest length that at least ``share`` of the documents don't exceed."""
    return histogram.where(F.col("docs_share_at_most") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length histogram of ``documents`` under the byte-level vocabulary."""
    return length_histogram(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_path("byte_bpe_50k.json"))
