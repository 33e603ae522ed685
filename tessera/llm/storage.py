"""Written intermediates: results that several later steps read are stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` as Parquet under the shared checkpoint folder and read it back.

    The written rows are fixed: a lost executor can't change ids that were given out per task.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def small_side(frame: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``max_rows`` rows; a larger one joins by a shuffle."""
    return F.broadcast(frame) if frame.count() <= max_rows else frame
