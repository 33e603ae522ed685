"""The whole lab as one job: from staged files to a restored company table.

Steps, in the lab's order:

1. create the company table and load the staged CSV files, setting bad
   lines aside; truncate it and load the same files again;
2. expose the filing documents as typed views;
3. compute the price trend (stored, then served again from the store) and
   the volume change;
4. derive the revenue report of the lab's filer;
5. on the table history: clone the company table, apply the bad update,
   restore the table as it was before it, and undrop dropped tables.

Returns one row per step with the number of rows it produced. Every step is
a Spark job over the given tables; only those counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import filings, history, prices
from tessera.plans.loads import CompanyLoader
from tessera.plans.stored import ResultStore, price_trend_stored
from tessera.session import fresh_dir
from tessera.sources.tables import read_table


def lab_full_run(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or fresh_dir(spark, "lab-run")
    steps: list[tuple[str, int]] = []

    lines = read_table(spark, root, "staged_company_lines")
    loader = CompanyLoader(spark, f"{work}/warehouse")
    loader.create()
    loader.load(lines)
    steps.append(("load company files", loader.read().count()))
    steps.append(("lines set aside", loader.rejected().count()))
    loader.truncate()
    steps.append(("truncate company table", loader.read().count()))
    loader.load(lines)
    steps.append(("reload company files", loader.read().count()))

    facts = read_table(spark, root, "filing_fact_docs")
    index = read_table(spark, root, "filing_index_docs")
    filings.register_views(spark, index, facts)
    steps.append(("filing index view", spark.table("sec_filings_index_view").count()))
    steps.append(("filing attributes view", spark.table("sec_filings_attributes_view").count()))

    store = ResultStore(spark, f"{work}/results")
    steps.append(("price trend", price_trend_stored(spark, root, store).count()))
    steps.append(("price trend from stored result", price_trend_stored(spark, root, store).count()))
    series, companies = read_table(spark, root, "price_series"), read_table(spark, root, "companies")
    steps.append(("volume change", prices.volume_change(series, companies).count()))
    steps.append(("revenue report", filings.company_quarterly_sales(facts, index).count()))

    lab = history.LabHistory.seeded(spark, f"{work}/history",
                                    read_table(spark, root, "statement_log"),
                                    read_table(spark, root, "table_changes"))
    steps.append(("clone company table", history.apply_company_clone(lab).count()))
    steps.append(("bad update", history.apply_update_column(lab).count()))
    steps.append(("restore before bad update", history.apply_bad_update_restore(lab).count()))
    steps.append(("undrop dropped tables", history.apply_table_undrop(lab).count()))
    return spark.createDataFrame(steps, "step string, rows bigint")


def lab_full_run_job(spark: SparkSession, root: str) -> DataFrame:
    return lab_full_run(spark, root)
