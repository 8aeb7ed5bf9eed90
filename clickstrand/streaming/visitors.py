"""Unique visitors and clicks per key on a stream, with state that never
expires: exact (per user) or as a per-key Bloom filter counts them.

One stateful aggregation in update mode keeps an entry per (key, item), where an
item is the user (exact) or one of the user's filter bits (Bloom), and one entry
per key with its row count.  Every entry remembers the time of the first and of
the last micro-batch that touched it.  Spark fixes that time per micro-batch
and repeats it on a retry, so an updated entry is new exactly when both are
equal, in whatever order rows arrive.  New users are counted as they are; new
bits by the rows that set them first, which presumes rows in ``seq`` order.
State is keyed by (key, item), so a key holding a large share of rows is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstrand.functions.bloom import bloom_positions
from clickstrand.streaming.sinks import Snapshots, start

ITEM, PV = 0, 1


def _first_seen_state(rows: DataFrame, keys: Sequence[str], items: Column, order: str) -> DataFrame:
    entries = F.array_union(
        F.transform(F.array_distinct(items),
                    lambda i: F.struct(F.lit(ITEM).alias("kind"), i.cast("string").alias("item"))),
        F.array(F.struct(F.lit(PV).alias("kind"), F.lit(None).cast("string").alias("item"))))
    exploded = rows.select(*keys, order, F.current_timestamp().alias("at"), F.explode(entries).alias("e"))
    flat = exploded.select(*keys, order, "at", F.col("e.kind").alias("kind"), F.col("e.item").alias("item"))
    return flat.groupBy(*keys, "kind", "item").agg(
        F.min(order).alias("first"), F.min("at").alias("first_at"), F.max("at").alias("last_at"),
        F.count(F.lit(1)).alias("n"))


class VisitorChangelog:
    """``foreachBatch`` sink turning first-seen updates into per-key totals.

    After each batch it writes a full snapshot of every key's totals, reading
    only the previous snapshot.  ``raised`` counts the visitors that the new
    entries of a key stand for.
    """

    def __init__(self, out: str, keys: Sequence[str], uv_name: str, raised: Column):
        self.out, self.keys, self.uv_name = out.rstrip("/"), list(keys), uv_name
        self.totals = Snapshots(f"{self.out}/totals")
        self.raised = raised

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        # several actions read this batch's aggregation output: keep it once
        updates = updates.persist()
        try:
            self._apply(updates, batch_id)
        finally:
            updates.unpersist()

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        keys, uv = self.keys, self.uv_name
        fresh = updates.where((F.col("kind") == ITEM) & (F.col("first_at") == F.col("last_at")))
        raised = fresh.groupBy(*keys).agg(self.raised.alias("_inc"))
        touched = updates.where(F.col("kind") == PV).select(*keys, F.col("n").alias("_pv"))
        before = self.totals.previous(spark, batch_id)
        # full outer merge of the previous snapshot with this batch's changes;
        # the previous side is renamed so both sides stay distinct
        if before is None:
            merged = touched.select(*keys, F.lit(0).cast("bigint").alias("_prev"), F.col("_pv").alias("pv"))
        else:
            old = before.select(*[F.col(k).alias(f"_old_{k}") for k in keys],
                                F.col(uv).alias("_old_uv"), F.col("pv").alias("_old_pv"))
            cond = None
            for k in keys:
                c = old[f"_old_{k}"].eqNullSafe(touched[k])
                cond = c if cond is None else cond & c
            merged = old.join(touched, on=cond, how="full").select(
                *[F.coalesce(touched[k], old[f"_old_{k}"]).alias(k) for k in keys],
                F.coalesce(old["_old_uv"], F.lit(0)).alias("_prev"),
                F.coalesce(touched["_pv"], old["_old_pv"]).alias("pv"))
        inc = raised.select(*[F.col(k).alias(f"_inc_{k}") for k in keys], "_inc")
        cond = None
        for k in keys:
            c = merged[k].eqNullSafe(inc[f"_inc_{k}"])
            cond = c if cond is None else cond & c
        snapshot = merged.join(inc, on=cond, how="left").select(
            *[merged[k] for k in keys],
            (F.col("_prev") + F.coalesce(F.col("_inc"), F.lit(0))).cast("bigint").alias(uv),
            F.col("pv").cast("bigint").alias("pv"))
        self.totals.write(snapshot, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.totals.current(spark)


def stream_uv_pv(rows: DataFrame, keys: Sequence[str], out: str, checkpoint: str, user: str = "user_id",
                 order: str = "seq", trigger: dict | None = None) -> tuple[StreamingQuery, VisitorChangelog]:
    """Exact UV and PV per key, updated after every micro-batch."""
    sink = VisitorChangelog(out, keys, "uv", F.count(F.lit(1)))
    state = _first_seen_state(rows, keys, F.array(F.col(user)), order)
    return start(state.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger), sink


def stream_bloom_uv_pv(rows: DataFrame, keys: Sequence[str], out: str, checkpoint: str, user: str = "user_id",
                       order: str = "seq", trigger: dict | None = None,
                       **bloom) -> tuple[StreamingQuery, VisitorChangelog]:
    """Bloom-counted UV and PV per key, updated after every micro-batch.  The
    filter is kept as the set of its set bits per key."""
    sink = VisitorChangelog(out, keys, "uv_bloom", F.count_distinct("first"))
    state = _first_seen_state(rows, keys, bloom_positions(F.col(user), **bloom), order)
    return start(state.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger), sink
