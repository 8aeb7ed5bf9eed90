"""Visits: a user's rows, cut wherever a long silence lies between two of them.

A crawler can send a large share of all rows, so no user's rows are sorted in
one task. Time is cut into slots as long as the silence that ends a visit. All
rows of a user within one slot surely belong together, so rows are first reduced
to *pieces*: one row per user, slot and item, which Spark pre-aggregates before it
shuffles. Only a user's slots, at most 48 a day for half an hour, are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstrand.functions.timefmt import epoch_ms
from clickstrand.operators.windows import MINUTE

#: Longest silence within a visit.
GAP = 30 * MINUTE

PIECE_SCHEMA = ("user_id string, slot bigint, item_id string, first_ms bigint, last_ms bigint, "
                "events bigint, page_views bigint, purchases bigint")
SESSION_COLUMNS = ["user_id", "session_start", "session_end", "events", "page_views", "purchases", "items"]


def session_pieces(rows: DataFrame, gap_ms: int = GAP) -> DataFrame:
    """Behavior rows reduced to one row per user, slot and item."""
    ms = epoch_ms(F.col("ts"))
    slot = ((ms - F.pmod(ms, F.lit(gap_ms))) / gap_ms).cast("bigint")
    return rows.groupBy("user_id", slot.alias("slot"), "item_id").agg(
        F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms"), F.count("*").alias("events"),
        F.count_if(F.col("behavior") == "pv").alias("page_views"), F.count_if(F.col("behavior") == "buy").alias("purchases"))


def merged_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces of several parts of the input, added up."""
    return pieces.groupBy("user_id", "slot", "item_id").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
        *[F.sum(c).alias(c) for c in ("events", "page_views", "purchases")])


def session_of_slot(pieces: DataFrame, gap_ms: int = GAP) -> DataFrame:
    """``user_id, slot, start_ms, end_ms``: the visit that each of a user's slots belongs to."""
    slots = pieces.groupBy("user_id", "slot").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    silence = F.col("first_ms") - F.lag("last_ms").over(in_order)
    begins = F.when(silence.isNull() | (silence > gap_ms), F.col("first_ms"))
    started = slots.select("user_id", "slot", "last_ms", begins.alias("begins")) \
        .select("user_id", "slot", "last_ms", F.last("begins", ignorenulls=True).over(in_order).alias("start_ms"))
    whole = Window.partitionBy("user_id", "start_ms")
    return started.select("user_id", "slot", "start_ms", F.max("last_ms").over(whole).alias("end_ms"))


def summed_sessions(placed: DataFrame) -> DataFrame:
    """One row per visit from pieces that know their visit (``start_ms``, ``end_ms``)."""
    return placed.groupBy("user_id", "start_ms", "end_ms").agg(
        *[F.sum(c).alias(c) for c in ("events", "page_views", "purchases")], F.count_distinct("item_id").alias("items")) \
        .select("user_id", F.timestamp_millis("start_ms").alias("session_start"), F.timestamp_millis("end_ms").alias("session_end"),
                "events", "page_views", "purchases", "items")
