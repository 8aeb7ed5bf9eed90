"""Unique visitors (UV) and clicks (PV) per key: exact, running, Bloom-counted
and HyperLogLog-estimated.

A few keys (a flagship activity, a crawler user) can hold a large share of all
rows.  Every operator here therefore works on (key, user) or (key, bit) pairs
that Spark pre-aggregates map-side, and running values use the bucketed prefix
sums of ``operators.prefix`` instead of one ordered window per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstrand.functions.bloom import (
    ACTIVITY_FILTER_BITS, ACTIVITY_FILTER_HASHES, bloom_positions,
)
from clickstrand.functions.timefmt import epoch_ms
from clickstrand.operators.prefix import DEFAULT_BUCKET_WIDTH, running_sums
from clickstrand.operators.windows import HOUR
from clickstrand.session import shared_dir


def uv_pv(df: DataFrame, keys: Sequence[str], user: str = "user_id",
          uv_name: str = "uv", pv_name: str = "pv") -> DataFrame:
    """Exact distinct users and row count per key."""
    return df.groupBy(*keys).agg(F.count_distinct(F.col(user)).alias(uv_name),
                                 F.count(F.lit(1)).alias(pv_name))


def uv_pv_approx(df: DataFrame, keys: Sequence[str], user: str = "user_id",
                 rsd: float = 0.02, uv_name: str = "uv_approx", pv_name: str = "pv") -> DataFrame:
    """HyperLogLog++ estimate of distinct users with an exact row count.

    The sketch is mergeable, so the estimate does not depend on row order or
    partitioning; its state per key is fixed by ``rsd`` whatever the number of
    users: 2^12 registers (about 3 KB) at the default 2%, whose standard error
    of 1.6% keeps 99% of estimates within 5%.  Small groups are counted almost
    exactly by the sketch's linear-counting range.
    """
    return df.groupBy(*keys).agg(
        F.greatest(F.approx_count_distinct(F.col(user), rsd), F.lit(1)).cast("bigint").alias(uv_name),
        F.count(F.lit(1)).alias(pv_name))


def first_sightings(df: DataFrame, keys: Sequence[str], user: str, order: str) -> DataFrame:
    """``order`` values of the first row of every (key, user) pair."""
    return df.groupBy(*keys, user).agg(F.min(order).alias(order)).select(order)


def _flag_rows(df: DataFrame, firsts: DataFrame, order: str, flag: str) -> DataFrame:
    marked = firsts.distinct().withColumn(flag, F.lit(1).cast("bigint"))
    return (df.join(marked, on=order, how="left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(0).cast("bigint"))))


def _settled(df: DataFrame) -> DataFrame:
    """Checkpoint flagged rows to the shared folder: the running sums read them
    twice (rows and per-bucket totals), and the flag join is not redone."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def uv_pv_running(df: DataFrame, keys: Sequence[str], user: str = "user_id", order: str = "seq",
                  width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """After every row, its key's running exact UV and PV along ``order``.

    A row raises UV exactly when it is the first row of its (key, user) pair;
    those rows are found with a min-aggregate and flagged by a join on the
    unique ``order`` value, then UV and PV are bucketed running sums.
    """
    flagged = _settled(_flag_rows(df, first_sightings(df, keys, user, order), order, "_first"))
    return running_sums(flagged, keys, [order],
                        {"uv": F.col("_first"), "pv": F.lit(1).cast("bigint")}, width).drop("_first")


def bloom_first_setters(df: DataFrame, keys: Sequence[str], user: str, order: str,
                        hashes: int = ACTIVITY_FILTER_HASHES,
                        bits: int = ACTIVITY_FILTER_BITS) -> DataFrame:
    """Rows (by ``order``) that a per-key Bloom filter counts as new visitors.

    Rows arrive in ``order``; a row counts when at least one of its bit
    positions is still clear, and then sets all of them.  A bit is clear for a
    row exactly when no earlier row of the key has that bit, so a row counts
    exactly when it is the earliest row of its key for at least one of its
    bits.  That is a min-aggregate per (key, bit) - no sequential scan.
    """
    bits_df = df.select(*keys, order, F.explode(F.array_distinct(bloom_positions(F.col(user), hashes, bits)))
                        .alias("_bit"))
    return bits_df.groupBy(*keys, "_bit").agg(F.min(order).alias(order)).select(*keys, order)


def bloom_uv_pv(df: DataFrame, keys: Sequence[str], user: str = "user_id", order: str = "seq",
                hashes: int = ACTIVITY_FILTER_HASHES, bits: int = ACTIVITY_FILTER_BITS) -> DataFrame:
    """Bloom-counted UV (``uv_bloom``) and exact PV per key."""
    setters = bloom_first_setters(df, keys, user, order, hashes, bits)
    uv = setters.groupBy(*keys).agg(F.count_distinct(order).alias("uv_bloom"))
    pv = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("pv"))
    cond = None
    for k in keys:
        c = pv[k].eqNullSafe(uv[k])
        cond = c if cond is None else cond & c
    joined = pv.join(uv, cond, "left")
    return joined.select(*[pv[k] for k in keys],
                         F.coalesce(uv["uv_bloom"], F.lit(0)).cast("bigint").alias("uv_bloom"),
                         pv["pv"])


def bloom_uv_pv_running(df: DataFrame, keys: Sequence[str], user: str = "user_id", order: str = "seq",
                        hashes: int = ACTIVITY_FILTER_HASHES, bits: int = ACTIVITY_FILTER_BITS,
                        width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """After every row, its key's running Bloom UV and PV along ``order``."""
    setters = bloom_first_setters(df, keys, user, order, hashes, bits).select(order)
    flagged = _settled(_flag_rows(df, setters, order, "_new"))
    return running_sums(flagged, keys, [order],
                        {"uv_bloom": F.col("_new"), "pv": F.lit(1).cast("bigint")}, width).drop("_new")


# --- summaries that are kept ----------------------------------------------------------------

#: Binary logarithm of a summary's size: up to 4 KB, with a standard error of 1.6%.
SUMMARY_LG_K = 12
HOUR_NO = "hour_no"


def hourly_visitors(rows: DataFrame, keys: Sequence[str], user: str = "user_id", ts: str = "ts") -> DataFrame:
    """One row per key and clock hour (``hour_no``, hours since the epoch in UTC): ``pv`` and ``visitors``, a
    HyperLogLog sketch of the users. Sketches of any hours can be merged later without the rows."""
    return rows.groupBy(*keys, F.floor(epoch_ms(F.col(ts)) / HOUR).cast("bigint").alias(HOUR_NO)) \
        .agg(F.count("*").alias("pv"), F.hll_sketch_agg(user, F.lit(SUMMARY_LG_K)).alias("visitors"))


def visitor_estimate(sketch: Column) -> Column:
    """Distinct users of a sketch, at least 1. A sketch that was never merged is estimated by the order
    in which it saw its rows, a merged one by its registers alone, so it is merged with itself."""
    return F.greatest(F.hll_sketch_estimate(F.hll_union(sketch, sketch)), F.lit(1)).cast("bigint")


def visitors_between(hourly: DataFrame, keys: Sequence[str], first_hour: int, last_hour: int) -> DataFrame:
    """``pv`` and ``uv_approx`` per key over the hours from ``first_hour`` to ``last_hour``, from the table of ``hourly_visitors``."""
    return hourly.where(F.col(HOUR_NO).between(first_hour, last_hour)).groupBy(*keys) \
        .agg(F.sum("pv").alias("pv"), visitor_estimate(F.hll_union_agg("visitors")).alias("uv_approx"))


def rolling_visitors(hourly: DataFrame, keys: Sequence[str], hours: int = 24) -> DataFrame:
    """For each key and hour with rows, ``pv`` and ``uv_approx`` over the ``hours`` that end with it."""
    span = Window.partitionBy(*keys).orderBy(HOUR_NO).rangeBetween(1 - hours, 0)
    merged = hourly.select(*keys, HOUR_NO, F.sum("pv").over(span).alias("pv"), F.hll_union_agg("visitors").over(span).alias("visitors"))
    return merged.select(*keys, F.timestamp_millis(F.col(HOUR_NO) * HOUR).alias("hour_start"), "pv", visitor_estimate(F.col("visitors")).alias("uv_approx"))
