"""Items with the same buyers, and what happened before a purchase."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A buyer's items are dealt into parts of about this many; two parts meet in one group of the join.
PART = 512


def _best(df: DataFrame, key: str, other: str, n: int) -> DataFrame:
    """The ``n`` most similar rows of each ``key``, numbered from 0; ties to the smaller ``other``."""
    order = Window.partitionBy(key).orderBy(F.desc("similarity"), other)
    return df.withColumn("rank_no", F.row_number().over(order) - 1).where(F.col("rank_no") < n)


def items_with_same_buyers(bought: DataFrame, settle: Callable[[DataFrame, str], DataFrame], n: int = 3, part: int = PART) -> DataFrame:
    """For every item the ``n`` items whose buyers overlap most with its own:
    ``item_id, rank_no, other_item_id, common_buyers, similarity`` (shared buyers
    by buyers of at least one of the two).

    ``bought`` holds ``user_id, item_id``, repeated or not. ``settle(df, name)`` writes a
    table that is read several times, and returns a reader for it.

    The work grows with the pairs of items in a buyer's basket, so baskets are
    kept small in two exact ways. Items that the same users bought are alike to all
    others: one of them, the smallest id, stands for all. A heavy buyer, such as a
    crawler, buys many items that nobody else buys, and these become one. What is
    left of a basket is dealt into parts, and every two parts meet in a group of
    their own, so that the largest basket is spread over many tasks.
    """
    bought = settle(bought.select("user_id", "item_id").distinct(), "bought")
    # 128 bits of all buyers' hashes and their number tell sets of buyers apart
    buyers = bought.groupBy("item_id").agg(F.bit_xor(F.xxhash64("user_id")).alias("x"), F.bit_xor(F.xxhash64("user_id", F.lit(1))).alias("y"),
                                           F.count("*").alias("buyers"))
    alike = buyers.groupBy("x", "y", "buyers").agg(F.min("item_id").alias("stands"))
    items = settle(buyers.join(alike, ["x", "y", "buyers"]).select("item_id", "stands", "buyers"), "items")
    # of items with the same buyers only the first few can be recommended
    first = F.row_number().over(Window.partitionBy("stands").orderBy("item_id"))
    leading = settle(items.select("stands", F.col("item_id").alias("other_item_id"), first.alias("place")).where(F.col("place") <= n + 1), "leading")

    baskets = settle(bought.join(items.where("item_id = stands"), "item_id").select("user_id", "item_id", "buyers"), "baskets")
    parts = baskets.groupBy("user_id").agg(F.ceil(F.count("*") / part).alias("parts"), F.count("*").alias("size")).where("size > 1")
    dealt = baskets.join(parts, "user_id").withColumn("part", F.pmod(F.xxhash64("item_id"), F.col("parts")))
    low = dealt.select("user_id", F.col("part").alias("low"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("high"),
                       F.col("item_id").alias("a"), F.col("buyers").alias("of_a"))
    high = dealt.select("user_id", F.explode(F.sequence(F.lit(0).cast("bigint"), "part")).alias("low"), F.col("part").alias("high"),
                        F.col("item_id").alias("b"), F.col("buyers").alias("of_b"))
    met = low.join(high, ["user_id", "low", "high"]).where("low < high OR a < b")
    swap = F.col("a") > F.col("b")
    pick = lambda yes, no: F.when(swap, F.col(yes)).otherwise(F.col(no))
    common = met.groupBy(pick("b", "a").alias("a"), pick("of_b", "of_a").alias("of_a"), pick("a", "b").alias("b"), pick("of_a", "of_b").alias("of_b")) \
        .agg(F.count("*").alias("common_buyers"))
    similarity = F.col("common_buyers") / (F.col("of_a") + F.col("of_b") - F.col("common_buyers"))
    pairs = common.select("a", "b", "common_buyers", similarity.alias("similarity"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "common_buyers", "similarity"))
    near = _best(both, "a", "b", n).drop("rank_no").join(leading.where(F.col("place") <= n).withColumnRenamed("stands", "b"), "b")
    others = _best(near, "a", "other_item_id", n).select(F.col("a").alias("stands"), "other_item_id", "common_buyers", "similarity")
    same = items.join(leading, "stands").where("item_id != other_item_id") \
        .select("item_id", "other_item_id", F.col("buyers").alias("common_buyers"), F.lit(1.0).alias("similarity"))
    found = same.unionByName(items.select("item_id", "stands").join(others, "stands").drop("stands"))
    return _best(found, "item_id", "other_item_id", n).select("item_id", F.col("rank_no").cast("int"), "other_item_id", "common_buyers", "similarity")


def views_before_purchase(rows: DataFrame) -> DataFrame:
    """Per purchase (distinct user, item and time) the number and the first and
    last time of the buyer's views of the item since the purchase before it.
    Views at the time of a purchase belong to it; views that none follows are left out."""
    events = rows.where(F.col("behavior").isin("pv", "buy")).select("user_id", "item_id", "ts", "behavior").distinct()
    # latest first, so that the running minimum is the next purchase at or after a row
    later = Window.partitionBy("user_id", "item_id").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    bought_at = F.min(F.when(F.col("behavior") == "buy", F.col("ts"))).over(later)
    view = F.col("behavior") == "pv"
    seen = F.when(view, F.col("ts"))
    return events.select("*", bought_at.alias("bought_at")).where("bought_at IS NOT NULL").groupBy("user_id", "item_id", "bought_at") \
        .agg(F.count_if(view).alias("views"), F.min(seen).alias("first_view_at"), F.max(seen).alias("last_view_at"))
