"""Alerts on the statement log as it streams in: unconditioned updates and deletes.

A successful UPDATE or DELETE whose text has no WHERE (as a whole word, any
case) changed every row of its table, which is usually a mistake. The
filter is stateless; the Parquet file sink records committed files in its
own metadata log together with the query checkpoint, so each alert is
written exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.documents import MAX_FILES

ALERT_COLUMNS = ["query_id", "database_name", "user_name", "start_time", "query_type",
                 "query_text", "rows_affected"]


def unconditioned_writes(log: DataFrame) -> DataFrame:
    """Successful UPDATE or DELETE statements without a WHERE clause (works on streams too)."""
    return (log.filter((F.col("execution_status") == "SUCCESS")
                       & F.col("query_type").isin("UPDATE", "DELETE")
                       & ~F.coalesce(F.col("query_text").rlike(r"(?i)\bwhere\b"), F.lit(False)))
            .select(*ALERT_COLUMNS))


def start_statement_alerts(spark: SparkSession, source: str, schema, sink: str, checkpoint: str,
                           available_now: bool = True, max_files: int = MAX_FILES) -> StreamingQuery:
    """Stream the log files under ``source`` and append alerts to the Parquet folder ``sink``."""
    log = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)
    writer = (unconditioned_writes(log).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
