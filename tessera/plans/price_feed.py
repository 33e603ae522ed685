"""Load the price feed from CSV files whose date format nobody declares.

Files come from different systems: one writes 2021-03-04, another 03/04/2021, a third 04-Mar-2021. Most such texts
fit one format only, but 03/04/2021 fits two. So a file's format is found from all its rows before any row is
parsed: it is the one that reads most of the file's dates. The distinct dates of each file are counted
first, as a few hundred texts stand for millions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tessera.functions.csv import split_fields, well_quoted
from tessera.operators.pin import with_columns_once
from tessera.operators.statements import StatementTables
from tessera.session import fresh_dir
from tessera.sources.stage import read_stage_lines

FEED_SCHEMA = StructType([StructField("ticker", StringType()), StructField("variable_name", StringType()),
                          StructField("date", DateType()), StructField("value", DoubleType()),
                          StructField("loaded_at", TimestampNTZType())])
REJECTS_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                             StructField("line", StringType()), StructField("reason", StringType())])
TARGET_TABLE, REJECTS_TABLE = "price_series", "price_series_rejects"

# Formats in order of preference, for files whose dates fit several.
DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd-MMM-yyyy", "dd.MM.yyyy", "yyyyMMdd"]
MOMENT = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?$"
NUMBER = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)$"


def read_date(text: Column, form: str) -> Column:
    """The date that ``text`` gives in one format; NULL for any other text."""
    return F.try_to_timestamp(text, F.lit(form)).cast("date")


def date_formats(dates: DataFrame, formats: list[str] = DATE_FORMATS) -> DataFrame:
    """Per file, the format that reads most of its dates: ``file_name, form``. ``dates`` has ``file_name, date``."""
    texts = dates.filter(F.col("date").isNotNull()).groupBy("file_name", "date").count()
    read = [F.sum(F.when(read_date(F.col("date"), form).isNotNull(), F.col("count")).otherwise(0)) for form in formats]
    # On a tie the format that is listed first wins.
    best = F.array_max(F.array(*[F.struct(n.alias("n"), F.lit(-i).alias("i"), F.lit(form).alias("form"))
                                 for i, (n, form) in enumerate(zip(read, formats))]))
    return texts.groupBy("file_name").agg(best.alias("best")).select("file_name", F.col("best.form").alias("form"))


def parse_feed(lines: DataFrame, formats: list[str] = DATE_FORMATS) -> DataFrame:
    """Every line after its file's header as a typed row: ``file_name, line_no, line, reason`` and the feed's columns.

    Fields follow the rules of ``tessera.functions.csv``; an empty one is NULL and other text stays as it is. ``reason``
    is NULL for readable lines. Lines are unreadable when a quote doesn't close, or when a filled date, value or
    arrival time can't be read.
    """
    staged = with_columns_once(lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).select("file_name", "line_no", "line"), {
        "_quoted": well_quoted(F.col("line")), "_fields": split_fields(F.col("line"))})
    texts = staged.select("file_name", "line_no", "line", "_quoted",
                          *[F.get("_fields", i).alias(f.name) for i, f in enumerate(FEED_SCHEMA.fields)])
    found = date_formats(texts.select("file_name", "date"), formats)
    # One row per file, sent to all tasks: a join by file name could bring all lines of a large file to one task.
    # A file without any date has no format.
    rows = texts.join(F.broadcast(found), "file_name", "left")
    dates = F.when(F.col("form") == formats[0], read_date(F.col("date"), formats[0]))
    for form in formats[1:]:
        dates = dates.when(F.col("form") == form, read_date(F.col("date"), form))
    typed = {"date": dates, "value": F.when(F.col("value").rlike(NUMBER), F.col("value").try_cast("double")),
             "loaded_at": F.when(F.col("loaded_at").rlike(MOMENT), F.col("loaded_at").try_cast("timestamp_ntz"))}
    rows = with_columns_once(rows, {f"_{name}": value for name, value in typed.items()})
    reason = F.when(~F.col("_quoted"), "bad quoting")
    for name in typed:
        reason = reason.when(F.col(name).isNotNull() & F.col(f"_{name}").isNull(), f"unreadable {name}")
    return rows.select("file_name", "line_no", "line", reason.alias("reason"),
                       *[F.col(f"_{f.name}").alias(f.name) if f.name in typed else f.name for f in FEED_SCHEMA.fields])


def load_price_feed(spark: SparkSession, folder: str, pattern: str = r".*csv.*", warehouse: str | None = None) -> DataFrame:
    """Load the feed files below ``folder`` into the table ``price_series`` and return it.

    Unreadable lines go to ``price_series_rejects`` with their file and line number; they don't stop the load.
    """
    tables = StatementTables(spark, warehouse or fresh_dir(spark, "price-feed"))
    if tables.statements().isEmpty():
        tables.run("CREATE_TABLE", f"CREATE TABLE {TARGET_TABLE} ({FEED_SCHEMA.toDDL()})", TARGET_TABLE,
                   {TARGET_TABLE: spark.createDataFrame([], FEED_SCHEMA)})
    parsed = parse_feed(read_stage_lines(spark, folder, pattern))
    tables.run("COPY", f"COPY INTO {TARGET_TABLE} PATTERN = '{pattern}'", TARGET_TABLE, {
        REJECTS_TABLE: parsed.filter(F.col("reason").isNotNull()).select(*REJECTS_SCHEMA.names),
        TARGET_TABLE: parsed.filter(F.col("reason").isNull()).select(*FEED_SCHEMA.names)})
    return tables.read(TARGET_TABLE, FEED_SCHEMA)


def rejected_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lines that the loads into this warehouse set aside."""
    return StatementTables(spark, warehouse).read(REJECTS_TABLE, REJECTS_SCHEMA, target=TARGET_TABLE)
