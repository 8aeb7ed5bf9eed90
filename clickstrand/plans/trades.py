"""Jobs over the trade feed: category totals with a grand total and the
per-trade running trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstrand.operators.totals import category_running_totals as running_trace
from clickstrand.operators.totals import category_totals as totals
from clickstrand.plans.landing import run_dir, write_table
from clickstrand.sources.tables import read_table


def category_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Traded quantity per category (a null category is its own group) plus the
    grand total; every received row counts, redelivered copies included."""
    out = run_dir(spark, "category_totals", out_dir)
    trades = read_table(spark, data_dir, "trade_feed").select("category", "qty")
    return write_table(totals(trades), f"{out}/category_totals")


def category_running_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """After every trade with a category (trade_id order): running sum of its
    category, the map of latest sums and their grand total."""
    out = run_dir(spark, "category_running_totals", out_dir)
    trades = read_table(spark, data_dir, "trade_feed").select("trade_id", "category", "qty")
    return write_table(running_trace(trades), f"{out}/category_running_totals")
