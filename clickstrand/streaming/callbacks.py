"""Handing micro-batch results to user code, and feeding one stream to two
sinks.

``category_map_callback`` keeps running category sums in Spark's aggregation
state; after each micro-batch it merges the changed sums into a changelog,
reads the latest sum of every category (a small dimension) and calls the user
function with ``(batch_id, {category: sum}, grand_total)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstrand.streaming.counts import stream_category_totals
from clickstrand.streaming.sinks import FINAL_BATCH, Snapshots, start

Callback = Callable[[SparkSession, int, dict, int], None]


class OneRowTable:
    """Default user callback: upsert ``(totals, grand_total)`` into a one-row
    table.  Each applied batch writes its own partition; a batch id at or below
    the last applied one is ignored.  The last applied id is remembered between
    calls and read from the table only once."""

    def __init__(self, path: str):
        self.snapshots = Snapshots(path)

    def __call__(self, spark: SparkSession, batch_id: int, totals: dict, grand_total: int) -> None:
        last = self.snapshots.previous_id(spark, FINAL_BATCH)
        if last is not None and batch_id <= last:
            return
        row = spark.createDataFrame([(totals, grand_total)], "totals map<string,bigint>, grand_total bigint")
        self.snapshots.write(row, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.snapshots.current(spark).select("totals", "grand_total")


def category_map_callback(trades: DataFrame, out: str, checkpoint: str, callback: Callback,
                          trigger: dict | None = None) -> StreamingQuery:
    """Call ``callback`` once per micro-batch with the batch id, the map of the
    latest running sum of every category seen so far (null categories left
    out, null quantities adding 0, redelivered copies counted) and its total."""
    sums = (trades.where(F.col("category").isNotNull())
            .groupBy("category").agg(F.sum(F.coalesce(F.col("qty"), F.lit(0))).cast("bigint").alias("total")))
    snapshots = Snapshots(f"{out.rstrip('/')}/category_sums")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = snapshots.previous(spark, batch_id)
        batch = batch.persist()  # the join reads it twice
        try:
            current = batch if before is None else before.join(batch, "category", "left_anti").unionByName(batch)
            snapshots.write(current, batch_id)
        finally:
            batch.unpersist()
        totals = {r["category"]: int(r["total"]) for r in snapshots.previous(spark, batch_id + 1).collect()}
        callback(spark, batch_id, totals, sum(totals.values()))

    return start(sums.writeStream.outputMode("update").foreachBatch(handle), checkpoint, trigger)


def printout_lines(trades: DataFrame) -> DataFrame:
    """Raw printout of each trade: ``Get:<TAB>(<category>, <qty>)``, nulls
    written as ``null``."""
    cat = F.coalesce(F.col("category"), F.lit("null"))
    qty = F.coalesce(F.col("qty").cast("string"), F.lit("null"))
    return trades.select("trade_id", F.concat(F.lit("Get:\t("), cat, F.lit(", "), qty, F.lit(")")).alias("line"))


def fan_out(trades: DataFrame, out: str, trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Feed one trade stream to a raw printout sink (JSON text files) and to
    the category-totals sink, each with its own checkpoint and progress."""
    base = out.rstrip("/")
    raw = start(printout_lines(trades).writeStream.format("json").option("path", f"{base}/printout")
                .outputMode("append"), f"{base}/_checkpoints/printout", trigger)
    totals = stream_category_totals(trades, f"{base}/totals", f"{base}/_checkpoints/totals", trigger)
    return raw, totals


def printout_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("trade_id bigint, line string").json(f"{out.rstrip('/')}/printout")
