"""The company stage: staged files given as one row per physical line.

A stage listing and pattern selection work on file names only, so they
read one column and aggregate it by file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.tables import read_table


def full_match(column, pattern: str):
    """True when the regular expression matches the whole value (case-sensitive)."""
    return column.rlike(f"^(?:{pattern})$")


def select_files(lines: DataFrame, pattern: str) -> DataFrame:
    """Distinct staged file names the pattern matches in full."""
    return lines.select("file_name").filter(full_match(F.col("file_name"), pattern)).distinct()


def stage_file_listing(lines: DataFrame) -> DataFrame:
    """Every staged file with its line count, size in bytes and modification time."""
    return lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("text_bytes"),
        F.max("last_modified").alias("last_modified"))


def stage_file_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_file_listing(read_table(spark, root, "staged_company_lines"))


def staged_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header that occur more than once within the same file.

    A delivery that repeats a line loads that row twice; this lists each
    repeated text with its count and first line number.
    """
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    return (data.groupBy("file_name", "line")
            .agg(F.count("*").alias("copies"), F.min("line_no").alias("first_line_no"))
            .filter(F.col("copies") > 1))


def staged_duplicate_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return staged_duplicate_lines(read_table(spark, root, "staged_company_lines"))


def stage_pattern_match(lines: DataFrame, pattern: str = ".*csv.*") -> DataFrame:
    return select_files(lines, pattern)


def stage_pattern_match_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_pattern_match(read_table(spark, root, "staged_company_lines"))


# Reference SQL (DuckDB dialect) for the listing and the selection.
STAGE_FILE_LISTING_SQL = """
SELECT file_name, count(*) AS lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS text_bytes,
       max(last_modified) AS last_modified
FROM staged_company_lines GROUP BY file_name
"""

STAGED_DUPLICATE_LINES_SQL = """
SELECT file_name, line, count(*) AS copies, min(line_no) AS first_line_no
FROM staged_company_lines WHERE line_no > 1 AND line <> ''
GROUP BY file_name, line HAVING count(*) > 1
"""

STAGE_PATTERN_MATCH_SQL = """
SELECT DISTINCT file_name FROM staged_company_lines
WHERE regexp_full_match(file_name, '.*csv.*')
"""


def _relative(path: Column, root: str) -> Column:
    """The part of ``path`` below ``root``."""
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "", root.rstrip("/")).lstrip("/")
    return F.regexp_extract(path, re.escape(bare) + "/(.*)$", 1)


def list_files(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Files under ``root`` as (file_name, length, last_modified), names relative to ``root``.

    Spark's binary-file source lists the files; only the path, size and
    modification time are selected, so no file content is read. With a
    ``pattern``, only names the regular expression matches in full are kept.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select(_relative(F.col("path"), root).alias("file_name"),
                     "length", F.col("modificationTime").cast("timestamp_ntz")
                     .alias("last_modified")))
    return files if pattern is None else files.filter(full_match(F.col("file_name"), pattern))


def read_pieces(spark: SparkSession, root: str, separator: str, pattern: str | None = None,
                files: Sequence[str] | None = None) -> DataFrame:
    """Staged text files cut at ``separator``: (file_name, line_no, line, last_modified), numbered from 1 in each file.

    ``file_name`` is relative to ``root``. With a ``pattern``, only names that it matches in full are read; with ``files``,
    only those paths. Spark leaves out files whose names start with a dot or an underscore.

    Large files are read in parts by many tasks. A piece's number is its place in its part plus the pieces of the
    parts before, which a running total over the parts gives. The pieces are written once below the checkpoint
    folder before they are counted: a second read could cut the files elsewhere.
    """
    # Paths arrive as URIs; a plus sign is no space in them.
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    pieces = (spark.read.option("recursiveFileLookup", True).text(list(files) if files is not None else root, lineSep=separator)
              .select(_relative(name, root).alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
                      F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
                      F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("last_modified")))
    if pattern is not None:
        pieces = pieces.filter(full_match(F.col("file_name"), pattern))
    folder = fresh_dir(spark, "stage-pieces")
    pieces.write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.schema(pieces.schema).parquet(folder)
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (pieces.groupBy("file_name", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
             .select("file_name", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return pieces.join(parts, ["file_name", "part"]).select(
        "file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line", "last_modified")


def read_stage_lines(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Staged text files, packed or not, as one row per physical line; see ``read_pieces``.

    Lines end at a newline only, so a carriage return stays data.
    """
    return read_pieces(spark, root, "\n", pattern)
