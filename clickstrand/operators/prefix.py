"""Running (prefix) aggregates along an arrival order, without hot partitions.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, and a running total over the whole input sends everything to a single
task.  Here the order column is cut into fixed-width ranges ("buckets").  Each
(key, bucket) group is ordered on its own, which bounds the rows one task sorts
by the bucket width; a small table of per-(key, bucket) totals, prefix-summed
over buckets, gives every bucket the total of all earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Width of one order range.  Order values are unique, so a bucket never holds
#: more rows than this, whatever the key distribution.
DEFAULT_BUCKET_WIDTH = 1 << 20

_BUCKET = "_prefix_bucket"


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def _group_columns(df: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Null-free stand-ins for the keys: the value (nulls replaced) plus a null
    flag per key.  Partitioning, grouping and joining on the same plain columns
    lets the final join reuse the window's partitioning and sort order."""
    cols = {}
    for i, k in enumerate(keys):
        value = F.col(k) if isinstance(df.schema[k].dataType, StringType) else F.col(k).cast("string")
        cols[f"_prefix_k{i}"] = F.coalesce(value, F.lit(""))
        cols[f"_prefix_n{i}"] = F.col(k).isNull()
    return cols


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: dict[str, Column], width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add one column per entry of ``values``: its running sum per ``keys``
    along ``order`` (inclusive of the current row).

    ``order[0]`` must be an integer column whose values are unique per row (or
    per group of rows ordered further by ``order[1:]``); it defines the buckets.
    Keys may be null; null keys form their own group.
    """
    names = list(values)
    tmp = {n: f"_prefix_v_{i}" for i, n in enumerate(names)}
    group = _group_columns(df, list(keys))
    part = [*group, _BUCKET]
    base = (df.withColumns(group).withColumn(_BUCKET, _bucket(order[0], width))
            .withColumns({tmp[n]: values[n] for n in names}))
    inner_w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = base.withColumns({f"_prefix_in_{i}": F.sum(tmp[n]).over(inner_w) for i, n in enumerate(names)})
    totals = base.groupBy(*part).agg(*[F.sum(tmp[n]).alias(f"_prefix_tot_{i}") for i, n in enumerate(names)])
    before_w = Window.partitionBy(*group).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, *[F.coalesce(F.sum(f"_prefix_tot_{i}").over(before_w), F.lit(0))
                                     .alias(f"_prefix_off_{i}") for i in range(len(names))])
    joined = inner.join(offsets, on=part, how="inner")
    out = joined.withColumns({n: (F.col(f"_prefix_in_{i}") + F.col(f"_prefix_off_{i}"))
                              for i, n in enumerate(names)})
    return out.drop(*part, *tmp.values(), *[f"_prefix_in_{i}" for i in range(len(names))],
                    *[f"_prefix_off_{i}" for i in range(len(names))])


def prior_max(df: DataFrame, order: str, value: Column, name: str,
              width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows with a smaller
    ``order`` (null for the first row).  ``order`` must be unique."""
    base = df.withColumn(_BUCKET, _bucket(order, width)).withColumn("_prefix_x", value)
    inner_w = Window.partitionBy(_BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = base.withColumn("_prefix_in", F.max("_prefix_x").over(inner_w))
    totals = base.groupBy(_BUCKET).agg(F.max("_prefix_x").alias("_prefix_tot"))
    before_w = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(_BUCKET).alias("_prefix_b"),
                            F.max("_prefix_tot").over(before_w).alias("_prefix_off"))
    joined = inner.join(offsets, inner[_BUCKET] == offsets["_prefix_b"], "inner")
    return (joined.withColumn(name, F.greatest("_prefix_in", "_prefix_off"))
            .drop(_BUCKET, "_prefix_b", "_prefix_x", "_prefix_in", "_prefix_off"))
