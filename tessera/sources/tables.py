"""Read the warehouse's raw tables, stored as one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root`` as ``<root>/<name>.parquet``.

    Only the columns and rows a job uses are read: Catalyst prunes the
    schema and pushes filters into the Parquet scan.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
