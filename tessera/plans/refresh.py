"""Keep a stored quarterly-sales table equal to a full recomputation as filings arrive.

The store keeps, besides the result, the typed sales facts and regular
index rows seen so far (the two sides of the revenue join), so a refresh
parses only the new documents. A batch can only change groups (filer,
measure wording, product) that gain a new fact-index pair; those groups are
recomputed from the stored rows of their filers and replace their old rows;
all other groups stay as written. Documents from a
source file that is already stored are ignored, so merging the same batch
twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.groups import GroupedTable
from tessera.operators.versioned import VersionedTable
from tessera.plans.filings import (join_sales, latest_of, quarterly_values,
                                   regular_index_rows, sales_fact_rows)

GROUP = ["cik", "measure_description", "product"]
RESULT_SCHEMA = ("cik string, company_name string, measure_description string, product string, period_end_date date, "
                 "covered_qtrs bigint, quarterly_value double")


class QuarterlySalesStore:
    """Typed join inputs plus the quarterly-sales result, under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.facts = VersionedTable(spark, f"{path}/sales_facts")
        self.index = VersionedTable(spark, f"{path}/regular_index")
        self.files = VersionedTable(spark, f"{path}/source_files")
        self.result = GroupedTable(spark, f"{path}/quarterly_sales", GROUP, RESULT_SCHEMA)

    @classmethod
    def build(cls, spark: SparkSession, path: str, fact_docs: DataFrame,
              index_docs: DataFrame) -> "QuarterlySalesStore":
        """Create the store from the documents so far, computing the full result once."""
        store = cls(spark, path)
        store.files.overwrite(_source_files(fact_docs, index_docs), {"op": "build"})
        store.facts.overwrite(sales_fact_rows(fact_docs), {"op": "build"})
        store.index.overwrite(regular_index_rows(index_docs), {"op": "build"})
        rows = quarterly_values(latest_of(join_sales(store.facts.read(), store.index.read())))
        store.result.upsert(rows)
        return store

    def refresh(self, fact_docs: DataFrame, index_docs: DataFrame) -> int:
        """Merge a batch of new documents; returns the number of groups rewritten."""
        seen = self.files.read()
        new_facts = fact_docs.join(seen, "source_file", "left_anti")
        new_index = index_docs.join(seen, "source_file", "left_anti")
        f_new = sales_fact_rows(new_facts).cache()
        i_new = regular_index_rows(new_index).cache()
        f_old, i_old = self.facts.read(), self.index.read()
        pairs = (join_sales(f_new, i_old).unionByName(join_sales(f_old, i_new))
                 .unionByName(join_sales(f_new, i_new)))
        groups = pairs.select(*GROUP).distinct().cache()
        n = groups.count()
        self.facts.append(f_new, {"op": "refresh"})
        self.index.append(i_new, {"op": "refresh"})
        if n:
            ciks = groups.select("cik").distinct()
            facts = self.facts.read().join(ciks, "cik", "left_semi")
            index = self.index.read().join(ciks, "cik", "left_semi")
            rows = quarterly_values(latest_of(join_sales(facts, index)))
            keyed = groups.select(*[F.col(c).alias(f"_g_{c}") for c in GROUP])
            cond = None
            for c in GROUP:
                e = rows[c].eqNullSafe(keyed[f"_g_{c}"])
                cond = e if cond is None else cond & e
            self.result.replace_groups(rows.join(keyed, cond, "left_semi"), groups)
        # Recording the files last makes a stopped refresh repeatable.
        self.files.append(_source_files(new_facts, new_index), {"op": "refresh"})
        for df in (f_new, i_new, groups):
            df.unpersist()
        return n

    def read(self) -> DataFrame:
        return self.result.read()


def _source_files(fact_docs: DataFrame, index_docs: DataFrame) -> DataFrame:
    return fact_docs.select("source_file").union(index_docs.select("source_file")).distinct()
