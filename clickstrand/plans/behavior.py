"""Jobs over the behavior log (CSV lines) and the behavior feed (JSON lines):
parsing with quarantine, sliding-window item counts, rankings, leaderboards
and hourly visitor counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrand.operators import parse as P
from clickstrand.operators.visitors import HOUR_NO, hourly_visitors, rolling_visitors, uv_pv, visitor_estimate
from clickstrand.operators.windows import (
    DAY, HOUR, MINUTE, SECOND, hour_start, leaderboard_reports, sliding_window_counts, top_n,
)
from clickstrand.plans.landing import land_parsed, run_dir, write_table
from clickstrand.sources.tables import read_table

# Window settings of the hot-items jobs: one minute sliding by five seconds,
# three items per window; the daily variant uses one day sliding by two hours.
HOT_SIZE, HOT_SLIDE, HOT_N = 60 * SECOND, 5 * SECOND, 3
DAILY_SIZE, DAILY_SLIDE = DAY, 2 * HOUR
# Behavior counts: ten minutes sliding by one minute.
BEHAVIOR_SIZE, BEHAVIOR_SLIDE = 10 * MINUTE, MINUTE

RANKED_COLUMNS = ["window_start", "window_end", "rank_no", "item_id", "view_count"]


def _parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the behavior log, parsed; ``reason`` is set where that failed."""
    return P.parse_behavior_csv(read_table(spark, data_dir, "behavior_log"))


def _parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the JSON behavior feed, parsed; ``reason`` is set where that failed."""
    return P.parse_behavior_json(read_table(spark, data_dir, "behavior_feed"))


def behavior_rows(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse and land the behavior log; (rows, quarantine)."""
    return land_parsed(_parsed_log(spark, data_dir), f"{out}/behavior_rows", P.BEHAVIOR_COLUMNS)


def feed_rows(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse and land the JSON behavior feed; (rows, quarantine)."""
    return land_parsed(_parsed_feed(spark, data_dir), f"{out}/feed_rows", P.BEHAVIOR_JSON_COLUMNS)


def parse_behavior_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed behavior rows of the behavior log (rejects land in the quarantine)."""
    rows, _ = behavior_rows(spark, data_dir, run_dir(spark, "parse_behavior_csv", out_dir))
    return rows


def behavior_log_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Behavior log lines that do not parse, with the reason."""
    return write_table(P.rejected(_parsed_log(spark, data_dir)), f"{run_dir(spark, 'behavior_log_rejects', out_dir)}/behavior_log_rejects")


def filter_page_views(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed behavior rows whose behavior is exactly ``pv``."""
    views, out = _page_views(spark, data_dir, "filter_page_views", out_dir)
    return write_table(views, f"{out}/filter_page_views")


def _page_views(spark, data_dir, job, out_dir):
    """Page views straight from the log, and the folder the job writes to."""
    return P.page_views(P.accepted(_parsed_log(spark, data_dir), P.BEHAVIOR_COLUMNS)), run_dir(spark, job, out_dir)


def item_window_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Page views per item in every one-minute window sliding by five seconds."""
    views, out = _page_views(spark, data_dir, "item_window_counts", out_dir)
    counts = sliding_window_counts(views, "ts", ["item_id"], HOT_SIZE, HOT_SLIDE)
    return write_table(counts, f"{out}/item_window_counts")


def ranked_items(views: DataFrame, size_ms: int, slide_ms: int, n: int, order: str = "desc",
                 key: str = "item_id") -> DataFrame:
    counts = sliding_window_counts(views, "ts", [key], size_ms, slide_ms)
    return top_n(counts, ["window_end"], "view_count", key, n, order) \
        .select("window_start", "window_end", "rank_no", key, "view_count")


def hot_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three most viewed items in every one-minute window sliding by five
    seconds; ties to the smaller item id; ``rank_no`` from 0.  Lines that do not
    parse land in the quarantine."""
    out = run_dir(spark, "hot_items", out_dir)
    rows, _ = behavior_rows(spark, data_dir, out)
    return write_table(ranked_items(P.page_views(rows), HOT_SIZE, HOT_SLIDE, HOT_N), f"{out}/hot_items")


def window_bottom_n(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three least viewed items per one-minute window (ascending order)."""
    views, out = _page_views(spark, data_dir, "window_bottom_n", out_dir)
    return write_table(ranked_items(views, HOT_SIZE, HOT_SLIDE, HOT_N, order="asc"),
                       f"{out}/window_bottom_n")


def hot_items_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three most viewed items in one-day windows sliding by two hours."""
    views, out = _page_views(spark, data_dir, "hot_items_daily", out_dir)
    return write_table(ranked_items(views, DAILY_SIZE, DAILY_SLIDE, HOT_N), f"{out}/hot_items_daily")


def hot_categories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three most viewed categories per one-minute window sliding by five seconds."""
    views, out = _page_views(spark, data_dir, "hot_categories", out_dir)
    ranked = ranked_items(views, HOT_SIZE, HOT_SLIDE, HOT_N, key="category_id")
    return write_table(ranked, f"{out}/hot_categories")


def hot_items_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One leaderboard text per window of ``hot_items``, also written as text files."""
    views, out = _page_views(spark, data_dir, "hot_items_report", out_dir)
    reports = leaderboard_reports(ranked_items(views, HOT_SIZE, HOT_SLIDE, HOT_N))
    table = write_table(reports, f"{out}/hot_items_report")
    table.select("report").write.mode("overwrite").text(f"{out}/hot_items_report_text")
    return table


def item_hourly_uv_pv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Page views and exact unique visitors per item per clock hour (UTC)."""
    views, out = _page_views(spark, data_dir, "item_hourly_uv_pv", out_dir)
    hourly = views.withColumn("hour_start", hour_start(F.col("ts")))
    return write_table(uv_pv(hourly, ["item_id", "hour_start"]).select("item_id", "hour_start", "pv", "uv"),
                       f"{out}/item_hourly_uv_pv")


def item_hourly_uv_approx(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact page views and estimated unique visitors per item per clock hour."""
    views, out = _page_views(spark, data_dir, "item_hourly_uv_approx", out_dir)
    hours = hourly_visitors(views, ["item_id"])
    return write_table(hours.select("item_id", F.timestamp_millis(F.col(HOUR_NO) * HOUR).alias("hour_start"), "pv",
                                    visitor_estimate(F.col("visitors")).alias("uv_approx")), f"{out}/item_hourly_uv_approx")


def item_rolling_uv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Page views and estimated unique visitors per item over the last 24 hours, for every hour
    with a view, from a table of hourly summaries (``item_hours``) that outlives the job."""
    views, out = _page_views(spark, data_dir, "item_rolling_uv", out_dir)
    hourly = write_table(hourly_visitors(views, ["item_id"]), f"{out}/item_hours")
    return write_table(rolling_visitors(hourly, ["item_id"]).select("item_id", "hour_start", "pv", "uv_approx"), f"{out}/item_rolling_uv")


def parse_behavior_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the JSON behavior feed (rejects land in the quarantine)."""
    rows, _ = feed_rows(spark, data_dir, run_dir(spark, "parse_behavior_json", out_dir))
    return rows


def behavior_feed_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """JSON behavior lines that do not parse, with the reason."""
    return write_table(P.rejected(_parsed_feed(spark, data_dir)), f"{run_dir(spark, 'behavior_feed_rejects', out_dir)}/behavior_feed_rejects")


def behavior_window_counts(rows: DataFrame) -> DataFrame:
    """Rows per (item, behavior) in ten-minute windows sliding by one minute;
    the ``counts`` field does not weigh rows."""
    return sliding_window_counts(rows, "ts", ["item_id", "behavior"], BEHAVIOR_SIZE, BEHAVIOR_SLIDE) \
        .select("item_id", "behavior", "window_start", "window_end", "view_count")


def behavior_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events per item and behavior in ten-minute windows sliding by one minute."""
    out = run_dir(spark, "behavior_counts", out_dir)
    rows, _ = feed_rows(spark, data_dir, out)
    return write_table(behavior_window_counts(rows), f"{out}/behavior_counts")


def behavior_top_n(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three items with most events of each behavior per ten-minute window."""
    out = run_dir(spark, "behavior_top_n", out_dir)
    columns = ["item_id", "behavior", "ts"]
    # Spark would move the filter for parsed lines before the parser, and so parse each line once for every condition
    parsed = write_table(_parsed_feed(spark, data_dir).select(*columns, "reason"), f"{out}/parsed_feed")
    rows = P.accepted(parsed, columns)
    ranked = top_n(behavior_window_counts(rows), ["window_start", "behavior"], "view_count", "item_id", HOT_N)
    return write_table(ranked.select("window_start", "window_end", "behavior", "rank_no", "item_id",
                                     "view_count"), f"{out}/behavior_top_n")


# Funnel steps, in order: page view, add to cart, purchase.
FUNNEL_STEPS = ["pv", "cart", "buy"]


def behavior_funnel_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per UTC day and category: distinct users who viewed, carted and bought
    (behavior codes matched exactly), and how many of the buyers also viewed.

    One pass of conditional distinct counts; a (user, day, category) pre-
    aggregate of flags first collapses repeated events, so the distinct counts
    shuffle one row per user and group instead of one per event.
    """
    out = run_dir(spark, "behavior_funnel_daily", out_dir)
    rows = P.accepted(_parsed_log(spark, data_dir), P.BEHAVIOR_COLUMNS)
    day = F.to_date(F.to_utc_timestamp(F.col("ts"), F.current_timezone()))
    per_user = (rows.where(F.col("behavior").isin(FUNNEL_STEPS))
                .groupBy(day.alias("day"), "category_id", "user_id")
                .agg(*[F.max((F.col("behavior") == s).cast("int")).alias(s) for s in FUNNEL_STEPS]))
    funnel = per_user.groupBy("day", "category_id").agg(
        F.sum("pv").cast("bigint").alias("viewers"),
        F.sum("cart").cast("bigint").alias("carters"),
        F.sum("buy").cast("bigint").alias("buyers"),
        F.sum(F.col("buy") * F.col("pv")).cast("bigint").alias("buyers_who_viewed"))
    return write_table(funnel, f"{out}/behavior_funnel_daily")


def item_conversion_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per item and UTC clock hour: distinct users who viewed it, distinct
    users who bought it, and the share of viewers who also bought it there.

    Events are first reduced to one row per (item, hour, user) with view and
    buy flags, so the distinct counts shuffle one row per user and group, and
    a hot item's users spread over many tasks.
    """
    out = run_dir(spark, "item_conversion_hourly", out_dir)
    rows = P.accepted(_parsed_log(spark, data_dir), P.BEHAVIOR_COLUMNS)
    per_user = (rows.where(F.col("behavior").isin("pv", "buy"))
                .groupBy("item_id", hour_start(F.col("ts")).alias("hour_start"), "user_id")
                .agg(F.max((F.col("behavior") == "pv").cast("int")).alias("v"),
                     F.max((F.col("behavior") == "buy").cast("int")).alias("b")))
    conv = per_user.groupBy("item_id", "hour_start").agg(
        F.sum("v").cast("bigint").alias("viewers"), F.sum("b").cast("bigint").alias("buyers"),
        F.sum(F.col("v") * F.col("b")).cast("bigint").alias("viewers_who_bought"))
    ratio = F.when(F.col("viewers") > 0, F.col("viewers_who_bought") / F.col("viewers"))
    return write_table(conv.withColumn("conversion", ratio), f"{out}/item_conversion_hourly")
