"""Quantity totals per category: final totals with a grand total, and the
per-trade trace of running sums, the map of latest sums and their total."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstrand.operators.prefix import running_sums
from clickstrand.session import shared_dir

#: Width of a range of order values whose trades are folded together.
RANGE_WIDTH = 1 << 13
#: Sums (trades times categories) that are worked out at once.
CELLS = 1 << 20
#: Most redelivered copies of one trade that a single task regenerates.
COPIES_PER_TASK = 100_000


def category_totals(trades: DataFrame, category: str = "category", qty: str = "qty") -> DataFrame:
    """Sum of ``qty`` per category plus one grand-total row.

    ``rollup`` computes both from one map-side partial aggregate; ``grouping``
    tells the grand-total row from the group of a null category.  Null
    quantities are ignored and an all-null group totals 0.
    """
    return (trades.rollup(category)
            .agg(F.coalesce(F.sum(qty), F.lit(0)).cast("bigint").alias("total"),
                 (F.grouping(category) == 1).alias("is_total"))
            .select(F.col(category).alias("category"), "is_total", "total"))


def category_running_totals(trades: DataFrame, order: str = "trade_id", category: str = "category",
                            qty: str = "qty", width: int = RANGE_WIDTH,
                            copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """After every trade (null categories left out), in ``order``: the running
    sum of its category, the map of every category seen so far to its latest
    running sum, and the map's total.

    The order is cut into short ranges.  Sums per range and category, carried on
    to the ranges after them, give each range the map it opens with; its trades
    are then folded into that map one by one.  No task sees more trades than
    one range has.

    Redelivered copies of a trade are identical and each counts.  They are
    first collapsed into one row with a copy count, and regenerated at the end
    in chunks of at most ``copies_per_task`` rows, spread over tasks: the k-th
    copy's values follow by arithmetic.
    """
    rows = trades.where(F.col(category).isNotNull() & F.col(order).isNotNull()).select(
        F.col(order).cast("bigint").alias("at"), F.col(category).alias("category"),
        F.coalesce(F.col(qty), F.lit(0)).cast("bigint").alias("q"))
    distinct = (rows.groupBy("at", "category", "q").agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("range", F.floor(F.col("at") / F.lit(width)).cast("bigint")))
    shared_dir(trades.sparkSession)  # where the checkpoint goes
    distinct = distinct.checkpoint()  # read several times below
    folded = (distinct.groupBy("range").cogroup(_opening_sums(distinct).groupBy("next_range"))
              .applyInArrow(_fold, "at bigint, category string, q bigint, copies bigint, "
                                   "totals map<string,bigint>, grand_total bigint"))
    # regenerate copies: first one row per chunk of copies, shuffled, then the copies
    chunk = F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / F.lit(copies_per_task))))
    chunks = folded.select("*", chunk.alias("chunk")).repartition("at", "chunk")
    first = F.col("chunk") * F.lit(copies_per_task) + 1
    last = F.least(F.col("copies"), (F.col("chunk") + 1) * F.lit(copies_per_task))
    copies = chunks.select("*", F.explode(F.sequence(first, last)).alias("k"))
    # sums inclusive of all copies minus the copies still to come
    to_come = F.col("q") * (F.col("copies") - F.col("k"))
    totals = F.transform_values("totals", lambda c, v: F.when(c == F.col("category"), v - to_come).otherwise(v))
    return copies.select(F.col("at").alias(order), F.col("category").alias(category),
                         (F.element_at("totals", F.col("category")) - to_come).alias("running_sum"),
                         totals.alias("totals"), (F.col("grand_total") - to_come).alias("grand_total"))


def _opening_sums(trades: DataFrame) -> DataFrame:
    """``next_range, seen, total``: the sum of every category seen before each range that has trades."""
    sums = trades.groupBy("range", "category").agg(F.sum(F.col("q") * F.col("copies")).alias("total"))
    # ranges with trades are numbered, so that gaps in the order cost nothing; there is one row per range
    numbers = trades.select("range").distinct().select("range", F.row_number().over(Window.orderBy("range")).alias("no"),
                                                       F.count("*").over(Window.partitionBy()).alias("last"))
    along = Window.partitionBy("category").orderBy("no")
    carried = sums.join(numbers, "range").select("category", "no", F.sum("total").over(along).alias("total"),
                                                 F.coalesce(F.lead("no").over(along), "last").alias("until"))
    opened = carried.where("no < until").select("category", "total", F.explode(F.sequence(F.col("no") + 1, "until")).alias("no"))
    return opened.join(numbers, "no").select(F.col("range").alias("next_range"), F.col("category").alias("seen"), "total")


def _fold(trades: pa.Table, opening: pa.Table) -> pa.Table:
    """The trades of one range with the sums after each of them."""
    trades = trades.sort_by([("at", "ascending"), ("category", "ascending"), ("q", "ascending")])
    names, own = np.unique(np.concatenate([trades["category"].to_numpy(), opening["seen"].to_numpy()]).astype(object), return_inverse=True)
    own, before = own[:len(trades)], own[len(trades):]
    sums, seen = np.zeros(len(names), np.int64), np.zeros(len(names), bool)
    sums[before], seen[before] = opening["total"].to_numpy(), True
    added = trades["q"].to_numpy() * trades["copies"].to_numpy()
    maps, grand = [], []
    step = max(1, CELLS // len(names))
    for at in range(0, len(trades), step):
        rows = np.arange(min(step, len(trades) - at))
        after, known = np.zeros((len(rows), len(names)), np.int64), np.zeros((len(rows), len(names)), bool)
        after[rows, own[at:at + step]], known[rows, own[at:at + step]] = added[at:at + step], True
        after, known = after.cumsum(axis=0) + sums, np.logical_or.accumulate(known, axis=0) | seen
        sums, seen = after[-1], known[-1]
        offsets = np.concatenate([[0], known.sum(axis=1).cumsum()]).astype(np.int32)
        maps.append(pa.MapArray.from_arrays(offsets, pa.array(names, pa.string()).take(pa.array(np.nonzero(known)[1])), pa.array(after[known])))
        grand.append(after.sum(axis=1))
    return trades.select(["at", "category", "q", "copies"]).append_column("totals", pa.chunked_array(maps)) \
        .append_column("grand_total", pa.array(np.concatenate(grand)))
