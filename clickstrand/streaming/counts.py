"""Running counts on streams with Spark's stateful aggregation in update mode:
words, first tokens, category totals, topic word counts, and line capture.

Each query keeps its aggregation state in its checkpoint and adds the keys
a micro-batch changed to a ``LatestTable``; ``result`` reads the latest value
per key.  Spark's state store spreads keys over tasks and pre-aggregates each
batch map-side, so a hot word or category costs one state row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstrand.operators.text import first_tokens, tokenize
from clickstrand.operators.topic import WORD_COUNT_TOPIC, encode_word_counts, topic_lines
from clickstrand.operators.totals import category_totals
from clickstrand.streaming.sinks import LatestTable, changelog_sink, latest, start


def capture_lines(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every streamed line unchanged to a Parquet folder.  The file sink
    commits each batch in its log, so after a stop and restart every line is
    present exactly once."""
    return start(lines.select("seq", "file", "value").writeStream.format("parquet")
                 .option("path", out).outputMode("append"), checkpoint, trigger)


def stream_word_counts(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    counts = tokenize(lines).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return start(counts.writeStream.outputMode("update").foreachBatch(LatestTable(out, ["word"])), checkpoint, trigger)


def stream_first_token_counts(lines: DataFrame, out: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    counts = first_tokens(lines).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return start(counts.writeStream.outputMode("update").foreachBatch(LatestTable(out, ["token"])), checkpoint, trigger)


def stream_category_totals(trades: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Totals per category and the grand total (``rollup``) kept in state."""
    totals = category_totals(trades)
    return start(totals.writeStream.outputMode("update").foreachBatch(LatestTable(out, ["category", "is_total"])), checkpoint, trigger)


def stream_topic_word_counts(records: DataFrame, out_topic: str, checkpoint: str, topic: str = "lines",
                             trigger: dict | None = None, servers: str | None = None) -> StreamingQuery:
    """Word counts of a topic; after each batch one record per changed word is
    appended to the output topic (a Kafka topic when ``servers`` is given,
    else a record folder with one idempotent partition per batch)."""
    lines = topic_lines(records, topic).withColumn("seq", F.lit(0).cast("bigint"))
    counts = tokenize(lines).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    if servers:
        def to_kafka(batch: DataFrame, batch_id: int) -> None:
            (encode_word_counts(batch, WORD_COUNT_TOPIC).write.format("kafka")
             .option("kafka.bootstrap.servers", servers).option("topic", out_topic).save())
        sink = to_kafka
    else:
        sink = changelog_sink(out_topic, lambda b: encode_word_counts(b, WORD_COUNT_TOPIC))
    return start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def word_count_result(spark: SparkSession, out: str) -> DataFrame:
    return LatestTable(out, ["word"]).current(spark)


def first_token_result(spark: SparkSession, out: str) -> DataFrame:
    return LatestTable(out, ["token"]).current(spark)


def category_totals_result(spark: SparkSession, out: str) -> DataFrame:
    return LatestTable(out, ["category", "is_total"]).current(spark)


def topic_records_result(spark: SparkSession, out_topic: str) -> DataFrame:
    """Latest record per key of a record folder written by the topic sink."""
    return latest(spark, out_topic, ["key"], ["value", "topic"])
