"""Jobs over the activity log: unique visitors (exact, running, Bloom-counted,
estimated) and clicks per activity and event type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstrand.operators import parse as P
from clickstrand.operators.visitors import (
    bloom_uv_pv, bloom_uv_pv_running, uv_pv, uv_pv_approx, uv_pv_running,
)
from clickstrand.plans.landing import land_parsed, run_dir, write_table
from clickstrand.sources.tables import read_table

KEYS = ["activity_id", "event_type"]


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parse_activity(read_table(spark, data_dir, "activity_log"))


def activity_rows(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse and land the activity log; (rows, quarantine)."""
    return land_parsed(_parsed(spark, data_dir), f"{out}/activity_rows", P.ACTIVITY_COLUMNS)


def parse_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five text fields per activity line (blank and short lines quarantined)."""
    rows, _ = activity_rows(spark, data_dir, run_dir(spark, "parse_activity", out_dir))
    return rows


def activity_uv_pv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact unique visitors and clicks per (activity, event type)."""
    out = run_dir(spark, "activity_uv_pv", out_dir)
    rows, _ = activity_rows(spark, data_dir, out)
    return write_table(uv_pv(rows, KEYS), f"{out}/activity_uv_pv")


def activity_daily_uv_pv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact unique visitors and clicks per (activity, event type, day); the day
    is the first ten characters of ``dt``, never parsed."""
    out = run_dir(spark, "activity_daily_uv_pv", out_dir)
    rows = P.accepted(_parsed(spark, data_dir), P.ACTIVITY_COLUMNS)
    daily = rows.withColumn("day", F.substring("dt", 1, 10))
    return write_table(uv_pv(daily, [*KEYS, "day"]), f"{out}/activity_daily_uv_pv")


def activity_uv_pv_running(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """After every activity row (seq order), its key's running exact UV and PV."""
    out = run_dir(spark, "activity_uv_pv_running", out_dir)
    rows, _ = activity_rows(spark, data_dir, out)
    running = uv_pv_running(rows.select("seq", *KEYS, "user_id"), KEYS)
    return write_table(running.select("seq", *KEYS, "uv", "pv"), f"{out}/activity_uv_pv_running")


def activity_uv_hll(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """HyperLogLog++ unique visitors with exact clicks per (activity, event type)."""
    out = run_dir(spark, "activity_uv_hll", out_dir)
    rows = P.accepted(_parsed(spark, data_dir), P.ACTIVITY_COLUMNS)
    return write_table(uv_pv_approx(rows, KEYS), f"{out}/activity_uv_hll")


def activity_uv_bloom(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unique visitors as a per-key Bloom filter counts them, with clicks."""
    out = run_dir(spark, "activity_uv_bloom", out_dir)
    rows, _ = activity_rows(spark, data_dir, out)
    return write_table(bloom_uv_pv(rows.select("seq", *KEYS, "user_id"), KEYS), f"{out}/activity_uv_bloom")


def activity_uv_bloom_running(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """After every activity row, its key's running Bloom-counted UV and PV."""
    out = run_dir(spark, "activity_uv_bloom_running", out_dir)
    rows, _ = activity_rows(spark, data_dir, out)
    running = bloom_uv_pv_running(rows.select("seq", *KEYS, "user_id"), KEYS)
    return write_table(running.select("seq", *KEYS, "uv_bloom", "pv"), f"{out}/activity_uv_bloom_running")


def activity_province_uv_pv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact unique visitors and clicks per (activity, province), provinces
    compared exactly as written (an empty province is its own group)."""
    out = run_dir(spark, "activity_province_uv_pv", out_dir)
    rows = P.accepted(_parsed(spark, data_dir), P.ACTIVITY_COLUMNS)
    return write_table(uv_pv(rows, ["activity_id", "province"]), f"{out}/activity_province_uv_pv")


def activity_retention(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per activity and first day: how many of that day's newcomers came on each day since.

    Clicks are reduced to one row per activity, user and day before anything is compared.
    """
    out = run_dir(spark, "activity_retention", out_dir)
    seen = P.accepted(_parsed(spark, data_dir), P.ACTIVITY_COLUMNS).select("activity_id", "user_id", F.substring("dt", 1, 10).alias("day")).distinct()
    first_day = F.min("day").over(Window.partitionBy("activity_id", "user_id"))
    users = seen.select("activity_id", first_day.alias("first_day"), "day").groupBy("activity_id", "first_day", "day").agg(F.count("*").alias("users"))
    newcomers = F.max(F.when(F.col("day") == F.col("first_day"), F.col("users"))).over(Window.partitionBy("activity_id", "first_day"))
    return write_table(users.withColumn("newcomers", newcomers).withColumn("retention", F.col("users") / F.col("newcomers")),
                       f"{out}/activity_retention")
