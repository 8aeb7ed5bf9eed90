"""Sliding-window counts on a stream with a zero-delay watermark that advances
row by row in arrival order.

For each row, ``M`` is the largest event time among rows that arrived before
it (all parsed rows, whatever their behavior).  A row is left out of a window
``[s, s + size)`` when ``s + size - 1 ms <= M`` - that window has already fired
- and still counts in its later windows.  Spark's own watermark advances once
per micro-batch, so it would accept or drop different rows depending on how
input is cut into batches.  This job keeps the row-level rule exactly,
whatever the batch sizes:

* ``streaming.arrival`` lands each micro-batch and gives every row its ``M``;
* rows are counted per (keys, pane) into their still-open windows only. Windows
  that lie wholly between the maximum before and after the batch are complete. The
  partial counts of the others are added to ``partials``, partitioned by the hour the
  window ends in;
* windows whose end the new maximum has passed are closed: the partials of their
  hours are summed and added to ``windows`` with the complete ones (optionally ranked and rendered), and
  hours in which every window is closed are removed, so that a batch opens only the
  hours it closes, however old the stream is;
* pairs of (row, window) that the watermark dropped go to ``late``;
* when the input ends, ``finish`` emits the windows that are still open.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrand.functions.timefmt import epoch_ms
from clickstrand.operators.lateness import dropped_window_pairs, watermarked_window_counts
from clickstrand.operators.windows import HOUR, leaderboard_reports, top_n
from clickstrand.streaming.arrival import ArrivalJob, M
from clickstrand.streaming.sinks import BATCH, delete_own_batches, partition_values, read_batch, write_batch

END_HOUR = "end_hour"


class ArrivalWindowCounts(ArrivalJob):
    """Counts the rows for which ``counted`` holds per ``keys`` and window. ``rank_by`` also keeps
    the ``top`` keys per window, ``reports`` renders these, ``late`` lists dropped pairs."""

    def __init__(self, out: str, parse: Callable[[DataFrame], DataFrame], columns: Sequence[str],
                 counted: Column, keys: Sequence[str], size_ms: int, slide_ms: int,
                 rank_by: str | None = None, top: int = 3, reports: bool = False, late: bool = False,
                 carry: Sequence[str] = ("seq", "item_id", "ts")):
        super().__init__(out, parse, columns)
        self.counted, self.keys, self.size, self.slide = counted, list(keys), size_ms, slide_ms
        self.rank_by, self.top, self.reports, self.late, self.carry = rank_by, top, reports, late, list(carry)
        self._first: int | None = None
        self._complete: DataFrame | None = None  # counts that only the batch being handled has rows of

    def handle(self, spark: SparkSession, marked: DataFrame, batch_id: int, before: int | None, after: int | None) -> None:
        if self._first is None:
            self._first = batch_id

        def inside(first: Column, last: Column) -> Column:
            """Whether no earlier row is as late as ``first`` and no window that holds ``last`` stays open."""
            return (F.lit(True) if before is None else first > before) & (F.lit(False) if after is None else last <= after)

        def counts(rows: DataFrame) -> DataFrame:
            return watermarked_window_counts(rows, self.counted, self.keys, self.size, self.slide, M)

        ts, reach = epoch_ms(F.col("ts")), self.size - 1
        complete = inside(epoch_ms(F.col("window_start")), epoch_ms(F.col("window_end")) - 1)
        self._complete = None if after is None else counts(marked).where(complete)
        partial = counts(marked.where(~inside(ts - reach, ts + reach))).where(~complete)
        end_hour = F.floor(epoch_ms(F.col("window_end")) / F.lit(HOUR)).cast("bigint")
        write_batch(partial.withColumn(END_HOUR, end_hour), self.path("partials"), batch_id, [END_HOUR])
        if self.late:
            write_batch(dropped_window_pairs(marked, self.counted, self.size, self.slide, M, carry=self.carry),
                        self.path("late"), batch_id)

    def close(self, spark: SparkSession, batch_id: int, before: int | None, after: int | None) -> None:
        """Emit windows with ``before < end - 1 ms <= after``."""
        partials, hours = self.path("partials"), []
        for hour in sorted(partition_values(spark, self.path("partials"), END_HOUR)):
            if before is not None and (hour + 1) * HOUR <= before:  # closed by an earlier batch
                delete_own_batches(spark, f"{partials}/{END_HOUR}={hour}", self._first)
            elif after is None or hour <= (after + 1) // HOUR:
                hours.append(f"{partials}/{END_HOUR}={hour}")
        complete, self._complete = self._complete, None
        closed = [] if complete is None else [complete]
        if hours and before is not None:
            last_ms = epoch_ms(F.col("window_end")) - F.lit(1)
            ends = (epoch_ms(F.col("window_start")) <= before) & (last_ms > before)
            ends = ends if after is None else ends & (last_ms <= after)
            closed.append(spark.read.option("basePath", partials).parquet(*hours).where(ends & (F.col(BATCH) <= batch_id))
                          .groupBy("window_start", "window_end", *self.keys).agg(F.sum("view_count").cast("bigint").alias("view_count")))
        if not closed:
            return
        write_batch(reduce(DataFrame.unionByName, closed), self.path("windows"), batch_id)
        if not self.rank_by:
            return
        emitted = read_batch(spark, self.path("windows"), batch_id)
        ranked = top_n(emitted, ["window_end"], "view_count", self.rank_by, self.top) \
            .select("window_start", "window_end", "rank_no", self.rank_by, "view_count")
        write_batch(ranked, self.path("ranked"), batch_id)
        if self.reports:
            ranked_back = read_batch(spark, self.path("ranked"), batch_id)
            write_batch(leaderboard_reports(ranked_back, self.rank_by), self.path("reports"), batch_id)


def watermarked_window_stream(rows: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int,
                              delay: str = "0 seconds", ts: str = "ts") -> DataFrame:
    """Spark's own event-time windows on a stream: ``withWatermark`` plus a
    windowed count, for append mode.

    The watermark advances once per micro-batch (to the largest event time of
    the previous batch minus ``delay``), so which late rows are dropped depends
    on how the input is cut into batches; windows are emitted once the
    watermark passes their end.  Use ``ArrivalWindowCounts`` where the row-by-row
    rule must hold exactly.
    """
    w = F.window(F.col(ts), f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    return (rows.withWatermark(ts, delay).groupBy(w.alias("w"), *keys)
            .agg(F.count(F.lit(1)).alias("view_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, "view_count"))
