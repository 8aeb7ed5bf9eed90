"""Visits on a stream, each emitted once, when no further row can extend it.

A row that lies more than the silence that ends a visit behind the latest time seen
before it is late and left out. So a visit is over once that time is twice the
silence past its last row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrand.functions.timefmt import epoch_ms
from clickstrand.operators.parse import BEHAVIOR_COLUMNS, parse_behavior_csv
from clickstrand.operators.sessions import GAP, merged_pieces, session_of_slot, session_pieces, summed_sessions
from clickstrand.streaming.arrival import ArrivalJob, M
from clickstrand.streaming.sinks import Changes, Snapshots, read_batch, write_batch


class ArrivalSessions(ArrivalJob):
    """Adds the visits that ended to the table ``sessions``.

    A micro-batch adds its rows, reduced to one per user, slot of time and item. When the
    latest time enters a new slot, at most once per half hour of event time, these are
    merged with the visits still open. What is over leaves; the rest is kept as the
    next open visits. A crawler's endless visit never comes together in one task.
    """

    def __init__(self, out: str, gap_ms: int = GAP):
        super().__init__(out, parse_behavior_csv, BEHAVIOR_COLUMNS)
        self.gap = gap_ms
        self.pieces = Changes(self.path("pieces"))
        self.merged, self.visits = Snapshots(self.path("merged_pieces")), Snapshots(self.path("visits"))

    def handle(self, spark: SparkSession, marked: DataFrame, batch_id: int, before: int | None, after: int | None) -> None:
        late = F.coalesce(F.col(M) - epoch_ms(F.col("ts")) > self.gap, F.lit(False))
        self.pieces.add(session_pieces(marked.where(~late), self.gap), batch_id)

    def close(self, spark: SparkSession, batch_id: int, before: int | None, after: int | None) -> None:
        if before is not None and after is not None and before // self.gap == after // self.gap:
            return
        last = self.visits.previous_id(spark, batch_id)
        pieces = self.pieces.since(spark, last, batch_id)
        if last is not None:
            still_open = read_batch(spark, self.visits.path, last).where("NOT over")
            pieces = still_open.select(*[c for c in still_open.columns if c not in ("start_ms", "end_ms", "over")]) \
                .unionByName(pieces.drop("batch_id"))
        if pieces is None:
            return
        self.merged.write(merged_pieces(pieces), batch_id)
        pieces = read_batch(spark, self.merged.path, batch_id)
        over = F.lit(True) if after is None else F.col("end_ms") < after - 2 * self.gap
        self.visits.write(pieces.join(session_of_slot(pieces, self.gap), ["user_id", "slot"]).withColumn("over", over), batch_id)
        write_batch(summed_sessions(read_batch(spark, self.visits.path, batch_id).where("over")), self.path("sessions"), batch_id)
        self.pieces.forget(spark, last)
