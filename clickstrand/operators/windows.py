"""Event-time windows: sliding counts, per-window rankings and leaderboards.

Windows are half-open ``[s, s + size)`` with ``s`` a multiple of ``slide``
since the epoch (UTC), so each row belongs to ``size / slide`` windows.

Rows are counted per slide-wide piece of time, and the pieces are added up to
windows, so that memory and shuffles grow with the rows, not with rows times windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstrand.functions.timefmt import epoch_ms, utc_text

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

#: Windows counted side by side in one row.
SPAN = 12
#: Tasks that the keys of a window are dealt to, at most. Few, so that a ranking can drop most keys before it shuffles.
SHARES = 16

# Leaderboard text pieces: a line of 19 hyphens, the label "time:" and, per
# entry, "No: ", the labels "item ID" (followed by two spaces) and "views".
REPORT_RULE = "-------------------"
REPORT_TIME_LABEL = "时间："
REPORT_RANK_LABEL = "No: "
REPORT_ITEM_LABEL = "商品ID  "
REPORT_VIEWS_LABEL = "浏览量"


def sliding_window_counts(df: DataFrame, ts_col: str, keys: Sequence[str],
                          size_ms: int, slide_ms: int, count_name: str = "view_count") -> DataFrame:
    """Rows per (window, keys) for every window holding at least one row.

    Returns ``window_start, window_end, *keys, <count_name>``.  Rows are counted
    per piece of time first (as long as the slide, if it divides the size), so a
    hot key costs one count per piece and task, not one shuffled row per event.

    Windows are then counted side by side, ``SPAN`` consecutive ones in a row of
    counters.  A task so never holds, shuffles or looks up one row per event and
    window.  These rows are small but unfold into many, so their partitions are
    not merged by size: ``spark.sql.shuffle.partitions`` says how many there are.
    """
    keys = list(keys)
    size, slide = size_ms * 1000, slide_ms * 1000
    piece, span = gcd(size, slide), SPAN * slide

    def floor(at: Column, width: int) -> Column:
        return at - F.pmod(at, F.lit(width))

    at = F.col("_start")
    pieces = (df.where(F.col(ts_col).isNotNull()).select(*keys, floor(F.unix_micros(F.col(ts_col)), piece).alias("_start"))
              .groupBy("_start", *keys).agg(F.count(F.lit(1)).alias("_n")))
    # windows that hold a piece start after its start less the size
    spans = F.sequence(floor(at - F.lit(size - piece), span), floor(at, span), F.lit(span))
    placed = (pieces.select(*keys, "_n", "_start", F.explode(spans).alias("_span"))
              .select(*keys, "_n", "_span", (at - F.col("_span")).alias("_into"), F.pmod(F.hash(*keys), F.lit(SHARES)).alias("_share"))
              .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_span", "_share"))
    counters = [F.sum(F.when((F.col("_into") >= i * slide) & (F.col("_into") < i * slide + size), F.col("_n"))).alias(f"_{i}") for i in range(SPAN)]
    return (placed.groupBy("_span", "_share", *keys).agg(*counters)
            .select("_span", *keys, F.posexplode(F.array(*[f"_{i}" for i in range(SPAN)])).alias("_i", count_name))
            .where(F.col(count_name).isNotNull()).withColumn("_start", F.col("_span") + F.col("_i").cast("long") * F.lit(slide))
            .select(F.timestamp_micros("_start").alias("window_start"), F.timestamp_micros(F.col("_start") + F.lit(size)).alias("window_end"),
                    *keys, count_name))


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts`` (independent of the session
    time zone)."""
    ms = epoch_ms(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(HOUR)))


def gapped_window_counts(df: DataFrame, ts_col: str, keys: Sequence[str],
                         size_ms: int, every_ms: int, count_name: str = "n") -> DataFrame:
    """Counts in windows ``[s, s + size)`` taken every ``every`` (> size):
    rows in the gaps belong to no window."""
    ms = epoch_ms(F.col(ts_col))
    start = ms - F.pmod(ms, F.lit(every_ms))
    return (df.where(F.pmod(ms, F.lit(every_ms)) < F.lit(size_ms))
            .groupBy(start.alias("start_ms"), *keys).agg(F.count(F.lit(1)).alias(count_name))
            .select(F.timestamp_millis("start_ms").alias("window_start"),
                    F.timestamp_millis(F.col("start_ms") + F.lit(size_ms)).alias("window_end"),
                    *keys, count_name))


def top_n(df: DataFrame, partition_by: Sequence[str], value: str, tie: str, n: int = 3,
          order: str = "desc") -> DataFrame:
    """Keep the first ``n`` rows per partition by ``value`` (``desc`` for the
    most, ``asc`` for the least), ties to the smaller ``tie`` in code-point
    order.  Adds ``rank_no`` = 0, 1, ... .

    The ``row_number() <= n`` filter lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so each map task forwards at most
    ``n`` rows per partition key.
    """
    ordering = F.col(value).desc() if order == "desc" else F.col(value).asc()
    w = Window.partitionBy(*partition_by).orderBy(ordering, F.col(tie).asc())
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n)
            .withColumn("rank_no", (F.col("_rn") - 1).cast("int"))
            .drop("_rn"))


def leaderboard_reports(ranked: DataFrame, item_col: str = "item_id",
                        count_col: str = "view_count") -> DataFrame:
    """One leaderboard text per ``window_end`` from ranked rows.

    The text is a rule of hyphens, the time label and the window end in UTC
    (``yyyy-MM-dd HH:mm:ss.S``), a newline, then one line per rank:
    ``No: <rank>商品ID  <item>: 浏览量<count>``.  Each window holds at most
    ``n`` ranked rows, so collecting them per window is bounded.
    """
    entry = F.struct(F.col("rank_no"), F.col(item_col).alias("item"), F.col(count_col).alias("cnt"))
    grouped = ranked.groupBy("window_end").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    lines = F.transform(F.col("entries"), lambda e: F.concat(
        F.lit(REPORT_RANK_LABEL), e["rank_no"].cast("string"), F.lit(REPORT_ITEM_LABEL),
        F.coalesce(e["item"], F.lit("null")), F.lit(": "), F.lit(REPORT_VIEWS_LABEL),
        e["cnt"].cast("string"), F.lit("\n")))
    header = F.concat(F.lit(REPORT_RULE), F.lit(REPORT_TIME_LABEL), utc_text(F.col("window_end")), F.lit("\n"))
    return grouped.select("window_end", F.concat(header, F.array_join(lines, "")).alias("report"))
