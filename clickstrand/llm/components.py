"""Connected components of a table of links, by joins and minimum aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstrand.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, which cuts its lineage."""
    path = f"{fresh_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``node, root`` for every linked node; ``root`` is the smallest node reachable.

    ``links`` has two columns of one comparable type. Large and small stars take
    turns: every node's neighbours are tied to the smallest node around it, until
    only stars are left, after a number of rounds that grows with the logarithm of
    the longest chain. A node's neighbours are never gathered, only their minimum.
    """
    a, b = links.columns
    low, high = F.least(a, b), F.greatest(a, b)
    edges = written(links.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        small = written(joined.select("u", F.col("m").alias("v")).unionByName(joined.select(F.col("v").alias("u"), F.col("m").alias("v")))
                        .where("u != v").distinct(), "links")
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            break
        edges = small
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def links_between_groups(meetings: DataFrame, similar: Callable[[DataFrame], DataFrame], possible, worth=None,
                         details: DataFrame | None = None, likely=None) -> DataFrame:
    """Enough verified links ``a, b`` to tie every group of similar keys together.

    ``meetings`` (``place, key``) says which keys may be similar: those that share
    a place; further columns describe the key. ``similar`` keeps the truly similar
    of a table of pairs, and ``possible(a, b)`` is a cheap condition that all similar
    pairs fulfil; ``a`` and ``b`` give a key's columns by name. ``worth(place, a, b)``
    is what a shared place counts, up to 1: only pairs whose places add up to 1 or more
    are compared. Without it every shared place is enough. ``details`` (``key`` and
    more columns) and ``likely(a, b)``, a stricter condition that all similar pairs fulfil
    too, keep keys of different groups apart that only share common places.

    First each key is compared with the best connected key that it meets most
    often. After that only keys of different groups are compared. A large group
    of near copies so costs about one comparison per member, not one per pair.
    """
    columns = [c for c in meetings.columns if c not in ("place", "key")]
    degree = meetings.groupBy("key").agg(F.count("*").alias("degree"))
    hubs = meetings.join(degree, "key").groupBy("place").agg(F.max(F.struct("degree", "key", *columns)).alias("hub"))
    near = meetings.join(hubs, "place").where((F.col("hub.key") != F.col("key")) & possible(F.col, lambda c: F.col(f"hub.{c}")))
    counted = F.sum(worth(F.col("place"), F.col, lambda c: F.col(f"hub.{c}"))) if worth else F.lit(1)
    often = (near.groupBy("key", F.col("hub.key").alias("hub")).agg(F.count("*").alias("n"), counted.alias("worth")).where("worth >= 1")
             .groupBy("key").agg(F.max(F.struct("n", "hub"))["hub"].alias("hub")))
    first = written(similar(written(often.select(F.col("key").alias("a"), F.col("hub").alias("b")), "pairs")), "links")
    groups = connected_components(first).withColumnRenamed("node", "key")

    described = meetings.join(details, "key") if details else meetings
    placed = written(described.join(groups, "key", "left").withColumn("root", F.coalesce("root", "key")), "meetings")
    mixed = placed.groupBy("place").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("place")
    apart = placed.join(mixed, "place")
    a, b = apart.alias("a"), apart.alias("b")
    of_a, of_b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    met = a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.key") < F.col("b.key")) & (F.col("a.root") != F.col("b.root"))
                 & possible(of_a, of_b) & (likely(of_a, of_b) if likely else F.lit(True)))
    counted = F.sum(worth(of_a("place"), of_a, of_b)) if worth else F.lit(1)
    pairs = written(met.groupBy(of_a("key").alias("a"), of_b("key").alias("b")).agg(counted.alias("worth")).where("worth >= 1").select("a", "b"), "pairs")
    return first.unionByName(similar(pairs))
