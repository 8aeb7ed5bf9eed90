"""Generated inputs: an inclusive number range and a seeded trade source.

Both are computed from ``spark.range`` ids with hash expressions, so every
partition produces its share in parallel and a retried task reproduces the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Trade categories are "A", "B", "C"; quantities are 1 to 10.
TRADE_CATEGORIES = 3
TRADE_MAX_QTY = 10


def number_sequence(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """The integers ``first`` to ``last`` inclusive, as column ``id``."""
    return spark.range(first, last + 1, numPartitions=partitions)


def generate_trades(spark: SparkSession, rows: int, seed: int = 0, tasks: int = 2,
                    start_ms: int = 0, step_ms: int = 5000) -> DataFrame:
    """``rows`` trades ``(trade_id, task_id, ts, category, qty)`` with a
    uniform category and quantity drawn from a hash of (seed, id)."""
    ids = spark.range(rows)
    draw_cat = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(1)), F.lit(TRADE_CATEGORIES))
    draw_qty = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(2)), F.lit(TRADE_MAX_QTY)) + 1
    return ids.select(
        F.col("id").alias("trade_id"),
        F.pmod(F.col("id"), F.lit(tasks)).cast("int").alias("task_id"),
        F.timestamp_millis(F.lit(start_ms) + F.col("id") * F.lit(step_ms)).alias("ts"),
        F.char(F.lit(65) + draw_cat).alias("category"),
        draw_qty.cast("bigint").alias("qty"))
