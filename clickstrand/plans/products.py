"""Jobs over the product view log: parsing, counts per product and operation,
and lateness against the arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstrand.operators import parse as P
from clickstrand.operators.lateness import lag_behind
from clickstrand.operators.visitors import uv_pv
from clickstrand.plans.landing import land_parsed, run_dir, write_table
from clickstrand.sources.tables import read_table


def product_rows(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    parsed = P.parse_product_view(read_table(spark, data_dir, "product_view_log"))
    return land_parsed(parsed, f"{out}/product_rows", P.PRODUCT_VIEW_COLUMNS)


def parse_product_view(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed product views; blank lines skipped, malformed lines quarantined."""
    rows, _ = product_rows(spark, data_dir, run_dir(spark, "parse_product_view", out_dir))
    return rows


def product_view_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Views and distinct users per (product, operation)."""
    out = run_dir(spark, "product_view_counts", out_dir)
    rows = P.accepted(P.parse_product_view(read_table(spark, data_dir, "product_view_log")), P.PRODUCT_VIEW_COLUMNS)
    counts = uv_pv(rows, ["product_id", "operation"], uv_name="users", pv_name="views")
    return write_table(counts.select("product_id", "operation", "views", "users"), f"{out}/product_view_counts")


def product_view_lateness(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each view lags behind the latest event time seen before it."""
    out = run_dir(spark, "product_view_lateness", out_dir)
    rows, _ = product_rows(spark, data_dir, out)
    return write_table(lag_behind(rows.select("seq", "product_id", "ts")), f"{out}/product_view_lateness")
