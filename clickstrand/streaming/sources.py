"""Streaming readers over landing folders.  Files are picked up in arrival
(modification time) order; ``max_files`` bounds each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "seq bigint, file string, value string"
TRADE_SCHEMA = "trade_id bigint, task_id int, ts timestamp, category string, qty bigint"
RECORD_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                 "timestamp timestamp, timestampType int")


def landed_stream(spark: SparkSession, folder: str, schema: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Collected lines (``seq, file, value``) as an unbounded, replayable stream."""
    return landed_stream(spark, folder, LINE_SCHEMA, max_files)


def trade_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return landed_stream(spark, folder, TRADE_SCHEMA, max_files)


def record_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Queue records with Kafka's columns, landed as files."""
    return landed_stream(spark, folder, RECORD_SCHEMA, max_files)
