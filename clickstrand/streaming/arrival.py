"""Stream jobs whose watermark moves with every row, in order of arrival.

Spark moves a watermark once per micro-batch, so which late rows count depends on
how input is cut into batches. Here each row is compared with the largest event time
among all rows that arrived before it, which is the same for any batches: a bucketed
prefix maximum within the batch, and the maximum carried over from earlier batches
(``progress``, one row per batch).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstrand.functions.timefmt import epoch_ms
from clickstrand.operators.lateness import with_prior_max
from clickstrand.operators.parse import rejected
from clickstrand.streaming.sinks import FINAL_BATCH, Snapshots, read_batch, read_batches, start, write_batch

#: Largest event time (ms) before a row; null for the first one.
M = "max_before_ms"


class ArrivalJob:
    """``foreachBatch`` job over a stream of collected lines.

    Parsed rows and the quarantine land first. ``handle`` then gets the rows with ``M``, and
    the largest event time before and after the batch. ``close`` emits what is over.
    All outputs have one partition per micro-batch, which a repeated batch replaces.
    """

    def __init__(self, out: str, parse: Callable[[DataFrame], DataFrame], columns: Sequence[str]):
        self.out, self.parse, self.columns = out.rstrip("/"), parse, list(columns)
        self.progress = Snapshots(self.path("progress"))

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _carried_max(self, spark: SparkSession, batch_id: int) -> int | None:
        done = self.progress.previous(spark, batch_id)
        return None if done is None else done.first()["max_ms"]

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        parsed = self.parse(lines)
        ok = F.col("reason").isNull()
        write_batch(parsed.select(*self.columns, F.when(~ok, F.col("file")).alias("file"),
                                  F.when(~ok, F.col("value")).alias("value"), "reason"),
                    self.path("landed"), batch_id)
        landed = read_batch(spark, self.path("landed"), batch_id)
        write_batch(rejected(landed), self.path("quarantine"), batch_id)
        rows = landed.where(ok).select(*self.columns)

        before = self._carried_max(spark, batch_id)
        marked = with_prior_max(rows, "seq", "ts", M)
        if before is not None:
            marked = marked.withColumn(M, F.greatest(F.col(M), F.lit(before)))
        marked = marked.persist()  # several outputs read the marked rows
        try:
            batch_max = marked.agg(F.max(epoch_ms(F.col("ts")))).first()[0]
            after = max((m for m in (before, batch_max) if m is not None), default=None)
            self.handle(spark, marked, batch_id, before, after)
            self.progress.write(spark.createDataFrame([(after,)], "max_ms bigint"), batch_id)
            if after is not None:
                self.close(spark, batch_id, before, after)
        finally:
            marked.unpersist()

    def handle(self, spark: SparkSession, marked: DataFrame, batch_id: int, before: int | None, after: int | None) -> None:
        raise NotImplementedError

    def close(self, spark: SparkSession, batch_id: int, before: int | None, after: int | None) -> None:
        """Emit what ended while the largest event time went from ``before`` to ``after`` (None: no bound)."""
        raise NotImplementedError

    def finish(self, spark: SparkSession) -> None:
        """The input has ended: emit everything that is still open."""
        self.close(spark, FINAL_BATCH, self._carried_max(spark, FINAL_BATCH), None)

    def table(self, spark: SparkSession, name: str) -> DataFrame | None:
        df = read_batches(spark, self.path(name))
        return df.drop("batch_id") if df is not None else None

    def run(self, lines: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return start(lines.writeStream.foreachBatch(self), checkpoint, trigger)
