"""The typed filing facts, stored once and kept up to date file by file.

Every filing analysis needs the facts as typed columns, and parsing their JSON text is most of its work. The store
keeps the typed rows as Parquet, grouped by source file, with a signature of the documents that each file had.
A refresh compares signatures, parses the documents of new and replaced files only, and drops the rows of
files that are gone. All other rows stay as they were written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.groups import GroupedTable
from tessera.operators.parallel import materialize
from tessera.plans.filings import filing_fact_view
from tessera.plans.stored import input_fingerprint, row_signature
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

VIEW_SCHEMA = ("source_file string, element_no bigint, variable string, cik string, adsh string, measure_description string, "
               "tag string, tag_version string, unit_of_measure string, value string, report bigint, statement string, "
               "period_start_date date, period_end_date date, covered_qtrs bigint, metadata string")


class FactStore:
    """Rows of ``filing_fact_view`` below ``path``. The analyses in ``tessera.plans.filings`` take them in place of documents."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = GroupedTable(spark, path, ["source_file"], VIEW_SCHEMA, about="signature string")

    def refresh(self, docs: DataFrame, inputs: str = "") -> int:
        """Bring the rows up to date with ``docs``; returns how many source files had changed.

        ``inputs`` may name the state of the tables that ``docs`` comes from, see ``reflects``.
        """
        now = docs.groupBy("source_file").agg(row_signature("element_no", "v").alias("signature"))
        known = self.table.groups().select("source_file", F.col("signature").alias("stored"))
        changed = materialize(now.join(known, "source_file", "full").filter(~F.col("signature").eqNullSafe(F.col("stored")))
                              .select("source_file", "signature"))
        n = changed.count()
        if n or not self.reflects(inputs):
            rows = filing_fact_view(docs.join(changed, "source_file", "left_semi"))
            self.table.replace_groups(rows, changed, f"refresh from {inputs}")
        return n

    def reflects(self, inputs: str) -> bool:
        """Whether the last refresh saw this state of the input tables, so that they need not even be read."""
        last = self.table.tables.statements().orderBy(F.desc("seq")).select("query_text").first()
        return last is not None and last.query_text == f"refresh from {inputs}"

    def read(self) -> DataFrame:
        return self.table.read()


def filing_fact_view_stored(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The typed facts of the documents below ``root``, from a store that all sessions of the cluster share."""
    path = path or f"{checkpoint_root(spark)}/tessera/filing-facts-{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    store = FactStore(spark, path)
    inputs = input_fingerprint(spark, [f"{root.rstrip('/')}/filing_fact_docs.parquet"])
    if not store.reflects(inputs):
        store.refresh(read_table(spark, root, "filing_fact_docs"), inputs)
    return store.read()


def filing_fact_view_stored_job(spark: SparkSession, root: str) -> DataFrame:
    return filing_fact_view_stored(spark, root)
