"""Arrival-order lateness: how far rows lag behind the latest event time seen
before them, and which windows a zero-delay watermark closes on them.

The watermark rule is per row: ``M`` is the largest event time among rows that
arrived earlier (smaller ``seq``).  A row is dropped from a window
``[s, s + size)`` when ``s + size - 1 ms <= M`` (that window has already
fired); it still counts in its later windows.  ``M`` is a global running
maximum, computed with the bucketed prefix maximum of ``operators.prefix``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstrand.functions.timefmt import epoch_ms
from clickstrand.operators.prefix import DEFAULT_BUCKET_WIDTH, prior_max


def with_prior_max(df: DataFrame, order: str = "seq", ts: str = "ts", name: str = "max_before_ms",
                   width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: the largest event time (ms) among rows of smaller order."""
    return prior_max(df, order, epoch_ms(F.col(ts)), name, width)


def lag_behind(df: DataFrame, order: str = "seq", ts: str = "ts",
               width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``lag_ms``: how far the row's time is behind the latest earlier time
    (0 when it is not behind, and for the first row)."""
    with_m = with_prior_max(df, order, ts, "_m", width)
    lag = F.greatest(F.col("_m") - epoch_ms(F.col(ts)), F.lit(0))
    return with_m.withColumn("lag_ms", F.coalesce(lag, F.lit(0)).cast("bigint")).drop("_m")


def _kept_windows(ts_ms: Column, m: Column, size_ms: int, slide_ms: int) -> Column:
    """Index of the last kept window of a row (windows indexed j = 0.. from the
    one starting in the row's own pane backwards); -1 when none is kept."""
    per_window = size_ms // slide_ms
    pane = F.floor(ts_ms / F.lit(slide_ms)).cast("bigint")
    # keep window j (start (pane - j) * slide) iff start + size - 1 > M
    #   iff start >= M - size + 2  iff  j <= pane - ceil((M - size + 2) / slide)
    min_start = m - F.lit(size_ms) + F.lit(2)
    last = pane - F.ceil(min_start / F.lit(slide_ms)).cast("bigint")
    return F.when(m.isNull(), F.lit(per_window - 1)).otherwise(
        F.least(F.lit(per_window - 1), F.greatest(last, F.lit(-1))))


def watermarked_window_counts(rows: DataFrame, counted: Column, keys: Sequence[str], size_ms: int,
                              slide_ms: int, m_col: str = "max_before_ms", ts: str = "ts",
                              count_name: str = "view_count") -> DataFrame:
    """Window counts where each counted row skips the windows the watermark
    ``m_col`` has already closed.  ``rows`` carries every parsed row (all of
    them advance the watermark); only rows where ``counted`` holds are counted.

    Rows are first reduced to (keys, pane, last kept window) counts, then fanned
    out to their kept windows only.
    """
    keys = list(keys)
    ts_ms = epoch_ms(F.col(ts))
    pane = F.floor(ts_ms / F.lit(slide_ms)).cast("bigint")
    reduced = (rows.where(counted)
               .select(*keys, pane.alias("pane"),
                       _kept_windows(ts_ms, F.col(m_col), size_ms, slide_ms).alias("last_j"))
               .where(F.col("last_j") >= 0)
               .groupBy(*keys, "pane", "last_j").agg(F.count(F.lit(1)).alias("n")))
    fanned = reduced.select(*keys, "pane", "n",
                            F.explode(F.sequence(F.lit(0), F.col("last_j"))).alias("j"))
    start_ms = (F.col("pane") - F.col("j")) * F.lit(slide_ms)
    return (fanned.groupBy(start_ms.alias("start_ms"), *keys).agg(F.sum("n").alias(count_name))
            .select(F.timestamp_millis("start_ms").alias("window_start"),
                    F.timestamp_millis(F.col("start_ms") + F.lit(size_ms)).alias("window_end"),
                    *keys, count_name))


def dropped_window_pairs(rows: DataFrame, counted: Column, size_ms: int, slide_ms: int,
                         m_col: str = "max_before_ms", ts: str = "ts",
                         carry: Sequence[str] = ("seq", "item_id", "ts")) -> DataFrame:
    """One row per (row, window) pair the watermark drops: ``carry`` columns
    plus ``window_start`` and ``window_end``."""
    per_window = size_ms // slide_ms
    ts_ms = epoch_ms(F.col(ts))
    pane = F.floor(ts_ms / F.lit(slide_ms)).cast("bigint")
    late = (rows.where(counted)
            .select(*carry, pane.alias("_pane"),
                    _kept_windows(ts_ms, F.col(m_col), size_ms, slide_ms).alias("_last"))
            .where(F.col("_last") < per_window - 1))
    pairs = late.select(*carry, "_pane",
                        F.explode(F.sequence(F.col("_last") + 1, F.lit(per_window - 1))).alias("_j"))
    start_ms = (F.col("_pane") - F.col("_j")) * F.lit(slide_ms)
    return pairs.select(*carry, F.timestamp_millis(start_ms).alias("window_start"),
                        F.timestamp_millis(start_ms + F.lit(size_ms)).alias("window_end"))
