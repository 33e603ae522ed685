"""Document tables: staged JSON-array files loaded whole, one document per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.versioned import VersionedTable
from tessera.sources.json_docs import read_json_arrays


def load_json_documents(spark: SparkSession, stage: str, table_path: str, pattern: str | None = None) -> DataFrame:
    """Load the JSON-array files under ``stage`` into the document table at ``table_path``.

    Every file is loaded unless ``pattern`` selects some by their path. Rows are
    ``source_file, element_no, doc``; the table is written in one commit and
    read back.
    """
    table = VersionedTable(spark, table_path)
    table.append(read_json_arrays(spark, stage, pattern), {"op": "load", "stage": stage})
    return table.read()
