"""Writing job outputs: parsed rows with their quarantine, and result tables.

Parsing is landed once: parsed rows and rejected lines go to one table,
partitioned by ``status``, from a single pass over the input.  Later steps
read the accepted partition back (partition pruning), which also cuts the
lineage so that a lost executor never re-parses the raw lines of earlier
stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrand.operators.parse import REJECT_COLUMNS
from clickstrand.session import fresh_dir

ACCEPTED, REJECTED = "accepted", "rejected"


def land_parsed(parsed: DataFrame, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Write parsed lines (typed ``columns``) and rejects (``seq, file, value,
    reason``) under ``path``; return readers for (accepted rows, quarantine)."""
    ok = F.col("reason").isNull()
    # the raw line is kept for rejects only; accepted rows carry typed columns
    extra = [F.when(~ok, F.col(c)).alias(c) if c != "reason" else F.col(c)
             for c in REJECT_COLUMNS if c not in columns]
    status = F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    (parsed.select(*columns, *extra, status.alias("status"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")  # replace the whole table
     .partitionBy("status").parquet(path))
    landed = parsed.sparkSession.read.parquet(path)
    return (landed.where(F.col("status") == ACCEPTED).select(*columns),
            landed.where(F.col("status") == REJECTED).select(*REJECT_COLUMNS))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table (replacing what the folder held) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The folder a job run writes below: ``out_dir`` when given, else a fresh
    folder below the shared folder."""
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, job)
