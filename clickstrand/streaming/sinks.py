"""Idempotent micro-batch sinks and helpers to run a stream.

A changelog table holds, per micro-batch, the rows that batch updated, in its
own ``batch_id`` partition.  Writing a batch replaces only that partition
(dynamic partition overwrite), so a retried batch leaves exactly one copy.
The current result is the latest row per key over all batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH = "batch_id"
#: Partition used for output written once the input has ended.
FINAL_BATCH = (1 << 62)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``path`` (below any
    ``partition_by`` columns), replacing what that batch wrote before.  Without
    ``partition_by`` an empty batch also leaves a file with its columns."""
    if partition_by:
        (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, BATCH).parquet(path))
    else:
        df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """What one batch wrote to ``path``; no other batch's folder is listed."""
    return spark.read.parquet(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All batch partitions of ``path`` (those below ``before`` if given), or
    None when nothing has been written yet."""
    try:
        df = spark.read.parquet(path)
    except Exception as err:  # nothing written yet: no folder, or no data files
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return df if before is None else df.where(F.col(BATCH) < F.lit(before))


def latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
           before: int | None = None) -> DataFrame | None:
    """Latest value columns per key over a changelog table."""
    df = read_batches(spark, path, before)
    if df is None:
        return None
    last = F.max_by(F.struct(*values), F.col(BATCH)).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def changelog_sink(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function that appends each batch's updates to ``path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, path, batch_id)
    return sink


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.  The default trigger processes what
    is available and stops; pass e.g. ``{"processingTime": "1 second"}`` for a
    continuously running query."""
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query and wait for it to stop (immediately for availableNow)."""
    query = start(writer, checkpoint, trigger)
    query.awaitTermination()
    return query


class Snapshots:
    """A table holding one full snapshot per micro-batch.

    Each batch reads only the snapshot of the batch before it and writes its
    own.  Snapshots that this object wrote are deleted once two newer ones
    exist, so neither work nor listing grows with the age of the stream.  The
    id of the last snapshot is remembered between batches; after a restart it
    is found once by listing the snapshots left.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._last: int | None = None
        self._known = False
        self._written: list[int] = []

    def previous_id(self, spark: SparkSession, batch_id: int) -> int | None:
        if not self._known or (self._last is not None and self._last >= batch_id):
            df = read_batches(spark, self.path, before=batch_id)
            self._last = None if df is None else df.agg(F.max(BATCH)).first()[0]
            self._known = True
        return self._last

    def previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        prev = self.previous_id(spark, batch_id)
        return None if prev is None else read_batch(spark, self.path, prev)

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)
        self._last, self._known = batch_id, True
        self._written = [*(i for i in self._written if i != batch_id), batch_id]
        while len(self._written) > 2:
            _delete(df.sparkSession, batch_path(self.path, self._written.pop(0)))

    def current(self, spark: SparkSession) -> DataFrame | None:
        df = read_batches(spark, self.path)
        if df is None:
            return None
        last = df.agg(F.max(BATCH)).first()[0]
        return df.where(F.col(BATCH) == F.lit(last)).drop(BATCH)


class Changes:
    """Rows that micro-batches add to a folder until they are merged into another table."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._written: list[int] = []

    def add(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)
        self._written = [*(i for i in self._written if i != batch_id), batch_id]

    def since(self, spark: SparkSession, after: int | None, upto: int) -> DataFrame | None:
        """Rows of the batches after ``after`` up to ``upto``."""
        df = read_batches(spark, self.path, upto + 1)
        return df if df is None or after is None else df.where(F.col(BATCH) > after)

    def forget(self, spark: SparkSession, upto: int | None) -> None:
        """Delete what this object wrote in the batches up to ``upto``."""
        while upto is not None and self._written and self._written[0] <= upto:
            _delete(spark, batch_path(self.path, self._written.pop(0)))


class LatestTable:
    """The latest row of every key: a sink for streams in update mode, and its reader.

    A micro-batch only adds the rows that it changed. Once in ``merge_every`` batches they
    are merged into one table, so that a reader opens few files however old the
    stream is. The changes stay until the merge after that, in case a batch is repeated.
    """

    def __init__(self, path: str, keys: Sequence[str], merge_every: int = 50):
        self.keys, self.merge_every = list(keys), merge_every
        self.changes, self.merged = Changes(f"{path.rstrip('/')}/changes"), Snapshots(f"{path.rstrip('/')}/merged")

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        self.changes.add(updates, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            before = self.merged.previous_id(spark, batch_id)
            self.merged.write(self._latest(spark, before, batch_id), batch_id)
            self.changes.forget(spark, before)

    def _latest(self, spark: SparkSession, merged: int | None, upto: int) -> DataFrame | None:
        rows = self.changes.since(spark, merged, upto)
        if merged is not None:
            rows = rows.unionByName(read_batch(spark, self.merged.path, merged).withColumn(BATCH, F.lit(merged)))
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in (*self.keys, BATCH)]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), BATCH).alias("_last")).select(*self.keys, "_last.*")

    def current(self, spark: SparkSession) -> DataFrame | None:
        """One row per key, or None before the first micro-batch."""
        return self._latest(spark, self.merged.previous_id(spark, FINAL_BATCH), FINAL_BATCH)


def _folder(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _delete(spark: SparkSession, folder: str) -> None:
    files, path = _folder(spark, folder)
    files.delete(path, True)


def delete_own_batches(spark: SparkSession, folder: str, first: int | None) -> None:
    """Delete the partitions of ``folder`` that batches from ``first`` on wrote, and the
    folder itself if nothing else is in it."""
    batches = partition_values(spark, folder, BATCH)
    own = [b for b in batches if first is not None and b >= first]
    for path in [folder] if len(own) == len(batches) else [batch_path(folder, b) for b in own]:
        _delete(spark, path)


def partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """The numbers that ``column`` has among the partitions of ``path``; only their folder is listed."""
    files, folder = _folder(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return [int(n.removeprefix(f"{column}=")) for n in names if n.startswith(f"{column}=")]
