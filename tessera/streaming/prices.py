"""Price feed as a stream: current values per key, and the price trend kept current.

The feed arrives as files of rows in arrival order. Exact repeats are
dropped by a streaming de-duplication on (ticker, variable, date,
loaded_at), then a streaming aggregation keeps, per (ticker, variable,
date), the row with the greatest ``loaded_at`` and the number of distinct
arrival times. Late rows of any age are still applied: no watermark is
set, so that state lives as long as the key (RocksDB keeps it on disk).
In update mode each micro-batch emits only the keys it changed, with their
full current value, and ``foreachBatch`` upserts them into a current-value
table, which writes only those keys; replaying a batch writes the same
values again.

The trend job keeps the current closes in the same way, but doesn't count
their arrivals. A repeat can't change the latest value, so this job needs no
de-duplication and its state holds one row per close. It rebuilds the trend
rows of the tickers a batch changed (a late close changes the ratio and
averages of the rows after it) and replaces those tickers' rows in the trend
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DoubleType, StringType, StructField, StructType,
                               TimestampNTZType)

from tessera.operators.groups import GroupedTable
from tessera.plans.prices import CLOSE, price_trend
from tessera.streaming.documents import MAX_FILES

PRICE_SCHEMA = StructType([StructField("ticker", StringType()),
                           StructField("variable_name", StringType()),
                           StructField("date", DateType()),
                           StructField("value", DoubleType()),
                           StructField("loaded_at", TimestampNTZType())])
KEY = ["ticker", "variable_name", "date"]
CURRENT_COLUMNS = [*KEY, "value", "loaded_at", "versions"]
CURRENT_SCHEMA = ("ticker string, variable_name string, date date, value double, loaded_at timestamp_ntz, "
                  "versions bigint")
CLOSE_COLUMNS = [*KEY, "value", "loaded_at"]
CLOSE_SCHEMA = "ticker string, variable_name string, date date, value double, loaded_at timestamp_ntz"
TREND_SCHEMA = ("primary_ticker string, company_name string, date date, post_market_close double, "
                "daily_return double, five_day_moving_avg_price double")


def _arrivals(spark: SparkSession, source: str, max_files: int) -> DataFrame:
    return spark.readStream.schema(PRICE_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)


def current_value_stream(spark: SparkSession, source: str, max_files: int = MAX_FILES) -> DataFrame:
    """Streaming current value per key; emits changed keys with their full current value."""
    return (_arrivals(spark, source, max_files).dropDuplicates([*KEY, "loaded_at"])
            .groupBy(*KEY)
            .agg(F.max(F.struct("loaded_at", "value")).alias("_latest"),
                 F.count("*").alias("versions"))
            .select(*KEY, "_latest.value", "_latest.loaded_at", "versions"))


def current_close_stream(spark: SparkSession, source: str, max_files: int = MAX_FILES) -> DataFrame:
    """Streaming current close per key; state is kept for closes only, one row each."""
    return (_arrivals(spark, source, max_files).filter(F.col("variable_name") == CLOSE)
            .groupBy(*KEY).agg(F.max(F.struct("loaded_at", "value")).alias("_latest"))
            .select(*KEY, "_latest.value", "_latest.loaded_at"))


def current_value_table(spark: SparkSession, path: str) -> GroupedTable:
    return GroupedTable(spark, path, KEY, CURRENT_SCHEMA)


def start_price_latest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the current-value table at ``table_path`` up to date with the feed at ``source``."""
    table = current_value_table(spark, table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select(*CURRENT_COLUMNS), f"batch {batch_id}")

    writer = (current_value_stream(spark, source).writeStream.outputMode("update")
              .foreachBatch(upsert).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    return current_value_table(spark, table_path).read()


def trend_table(spark: SparkSession, path: str) -> GroupedTable:
    return GroupedTable(spark, path, ["primary_ticker"], TREND_SCHEMA)


def start_price_trend(spark: SparkSession, source: str, companies: DataFrame, work: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the price trend over current closes at ``work``/trend up to date."""
    closes = GroupedTable(spark, f"{work}/closes", KEY, CLOSE_SCHEMA)
    trend = trend_table(spark, f"{work}/trend")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        closes.upsert(batch.select(*CLOSE_COLUMNS), f"batch {batch_id}")
        tickers = closes.last_changed().select(F.col("ticker").alias("primary_ticker")).distinct()
        current = closes.read()
        affected = current.join(tickers.withColumnRenamed("primary_ticker", "ticker"),
                                "ticker", "left_semi")
        rows = price_trend(affected, companies)
        trend.replace_groups(rows, tickers, f"batch {batch_id}")

    writer = (current_close_stream(spark, source).writeStream.outputMode("update")
              .foreachBatch(refresh).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_trend(spark: SparkSession, work: str) -> DataFrame:
    return trend_table(spark, f"{work}/trend").read()
