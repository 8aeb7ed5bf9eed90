"""Access to the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; later ``select``/``filter`` calls prune columns and
    push predicates into the Parquet scan. A task reads whole row groups, so
    tables should be written in row groups of about the size of a split."""
    return spark.read.parquet(table_path(data_dir, name))
