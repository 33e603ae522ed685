"""Spread CPU-heavy row work over the cluster when a scan yields too few tasks.

A Parquet file with a single row group is read by one task, so parsing its
JSON documents would use one core however large the cluster. When a scan
has fewer partitions than the cluster has cores, its rows are dealt out
round-robin first. Large inputs already span many partitions and are left
alone, so they pay no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import fresh_dir


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` itself, or ``df`` repartitioned round-robin to at least ``min_partitions``."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder in the shared checkpoint area; read it back.

    For an intermediate result that several branches of one job read:
    Catalyst prunes each branch differently, so the branches would not share
    a shuffle and each would recompute (and re-parse) the input. The written
    table also cuts the lineage, so a lost executor recomputes nothing before
    it, and each branch reads only the columns it needs.
    """
    path = fresh_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
