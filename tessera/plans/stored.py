"""Stored query results, reused while their inputs are unchanged.

A result is stored under its name and a fingerprint of its inputs: the
path, size and modification time of every file the inputs consist of,
listed through Spark's binary-file source without reading any content.
A call with the same name and fingerprint within the time to live returns
the stored rows without reading the inputs; after any input file changes,
or once the stored result is older than the time to live, the query runs
again and its result is stored again. Everyone using the same store folder
shares the results.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.versioned import VersionedTable
from tessera.plans.prices import price_trend
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

DEFAULT_TTL = timedelta(hours=24)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Tells whether any file under ``paths`` has changed: a hash of all paths, sizes and modification times.

    Spark lists and hashes the files; one row comes back, however many there are.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
               .load(paths).select("path", "length", "modificationTime"))
    return listing.agg(row_signature(*listing.columns)).first()[0]


def row_signature(*columns: str) -> Column:
    """Aggregate that tells two sets of rows apart, whatever their order; repeated rows count each time."""
    first, second = F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)
    return F.concat_ws("-", F.count("*"), F.sum(first.cast("decimal(38,0)")), F.sum(second.cast("decimal(38,0)")))


class ResultStore:
    """Named results stored as versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def get(self, name: str, inputs: list[str], compute: Callable[[], DataFrame],
            ttl: timedelta = DEFAULT_TTL, now: datetime | None = None) -> DataFrame:
        now = now or datetime.now()
        table = VersionedTable(self.spark, f"{self.root}/{name}/{input_fingerprint(self.spark, inputs)}")
        fresh = [i for i in (table.infos() if table.commits() else [])
                 if now - datetime.fromisoformat(i["created_at"]) < ttl]
        if fresh:
            return table.read()
        table.overwrite(compute(), {"op": "store", "created_at": now.isoformat()})
        return table.read()


def shared_store(spark: SparkSession) -> ResultStore:
    """The result store every job of this session's cluster shares."""
    return ResultStore(spark, f"{checkpoint_root(spark)}/tessera/stored-results")


def price_trend_stored(spark: SparkSession, root: str, store: ResultStore | None = None,
                       now: datetime | None = None) -> DataFrame:
    """The price trend, served from the store while its two input tables are unchanged."""
    store = store or shared_store(spark)
    inputs = [f"{root.rstrip('/')}/price_series.parquet", f"{root.rstrip('/')}/companies.parquet"]

    def compute() -> DataFrame:
        return price_trend(read_table(spark, root, "price_series"),
                           read_table(spark, root, "companies"))

    return store.get("price_trend", inputs, compute, now=now)


def price_trend_stored_job(spark: SparkSession, root: str) -> DataFrame:
    return price_trend_stored(spark, root)
