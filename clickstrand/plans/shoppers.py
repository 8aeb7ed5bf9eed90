"""Jobs about what users do over time: visits, purchases and what led to them,
recommendations, conversion, and one history of all behavior events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstrand.functions.timefmt import utc_day
from clickstrand.operators.baskets import items_with_same_buyers, views_before_purchase
from clickstrand.operators.parse import BEHAVIOR_COLUMNS, accepted, parse_behavior_csv
from clickstrand.operators.sessions import session_of_slot, session_pieces, summed_sessions
from clickstrand.plans.behavior import behavior_rows, feed_rows
from clickstrand.plans.landing import run_dir, write_table
from clickstrand.sources.tables import read_table

EVENT = ["user_id", "item_id", "category_id", "behavior", "ts"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavior rows straight from the log."""
    return accepted(parse_behavior_csv(read_table(spark, data_dir, "behavior_log")), BEHAVIOR_COLUMNS)


def user_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every user's visits, which half an hour of silence ends, with what happened in them."""
    out = run_dir(spark, "user_sessions", out_dir)
    pieces = write_table(session_pieces(_rows(spark, data_dir)), f"{out}/session_pieces")
    placed = pieces.join(session_of_slot(pieces), ["user_id", "slot"])
    return write_table(summed_sessions(placed), f"{out}/user_sessions")


def items_bought_together(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every item the three other items whose buyers overlap most with its own."""
    out = run_dir(spark, "items_bought_together", out_dir)
    bought = _rows(spark, data_dir).where("behavior = 'buy'")
    found = items_with_same_buyers(bought, lambda df, name: write_table(df, f"{out}/{name}"))
    return write_table(found, f"{out}/items_bought_together")


def purchase_paths(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every purchase with how often, and since when, its buyer had viewed the item."""
    return write_table(views_before_purchase(_rows(spark, data_dir)), f"{run_dir(spark, 'purchase_paths', out_dir)}/purchase_paths")


def category_conversion_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The categories of each UTC day by the share of their viewers who also bought in them that day."""
    did = lambda code: F.max((F.col("behavior") == code).cast("int"))
    per_user = _rows(spark, data_dir).where(F.col("behavior").isin("pv", "buy")) \
        .groupBy(utc_day(F.col("ts")).alias("day"), "category_id", "user_id").agg(did("pv").alias("viewed"), did("buy").alias("bought"))
    per_category = per_user.where("viewed = 1").groupBy("day", "category_id") \
        .agg(F.count("*").alias("viewers"), F.sum("bought").cast("bigint").alias("buyers")) \
        .withColumn("conversion", F.col("buyers") / F.col("viewers"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("conversion"), "category_id")) - 1
    ranked = per_category.select("day", rank.cast("int").alias("rank_no"), "category_id", "viewers", "buyers", "conversion")
    return write_table(ranked, f"{run_dir(spark, 'category_conversion_daily', out_dir)}/category_conversion_daily")


def merge_history(log: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per event of either source, with its UTC day and how many rows of each source state it."""
    marked = [df.select(*EVENT, F.lit(i == 0).alias("logged")) for i, df in enumerate((log, feed))]
    return marked[0].unionByName(marked[1]).groupBy(*EVENT) \
        .agg(F.count_if("logged").alias("log_rows"), F.count_if(~F.col("logged")).alias("feed_rows")) \
        .select(utc_day(F.col("ts")).alias("day"), *EVENT, "log_rows", "feed_rows")


def behavior_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both behavior logs as one table, stored by event day, with each event once.

    A run replaces the days that its input holds and leaves all other days as they
    are, so a repeated run changes nothing. Lines that do not parse land in the
    quarantine tables. Spark splits large days and merges small ones into files of
    even size.
    """
    out = run_dir(spark, "behavior_history", out_dir)
    history = merge_history(behavior_rows(spark, data_dir, out)[0], feed_rows(spark, data_dir, out)[0])
    path = f"{out}/behavior_history"
    history.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(history.columns)
