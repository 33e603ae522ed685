"""Company-filing analyses over JSON document tables.

``filing_index_docs`` holds one filing index document per row and
``filing_fact_docs`` one reported fact per row, both as JSON text in ``v``
with the staged file and array position they came from. The typed views
shred them into columns; the analyses derive the latest reported net
sales, quarterly values (the fourth quarter comes from the annual total),
restatements, growth and rankings.

Joins between facts and index documents are equi-joins on (cik, adsh); the
large fact side is filtered before it, so only qualifying facts shuffle.
Choosing the latest filing per figure is a hash aggregation of
``max(struct(...))`` (partial on the map side), so one filer holding a large
share of all facts does not land its whole history on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.json import (
    DECIMAL_SHAPE, as_date, as_integer, as_timestamp, compact_json, has_only_key,
    parse_json_text, string_fields, unwrap_json_text, wrap_json_text)
from tessera.functions.numeric import ratio, text_to_double
from tessera.operators.latest import latest_per_key
from tessera.operators.parallel import materialize, spread
from tessera.operators.pin import with_columns_once, with_fields
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

INDEX_KEYS = ["CIK", "COMPANY_NAME", "EIN", "ADSH", "TIMESTAMP_ACCEPTED", "FILED_DATE",
              "FORM_TYPE", "FISCAL_PERIOD", "FISCAL_YEAR"]
FACT_KEYS = ["VARIABLE", "CIK", "ADSH", "MEASURE_DESCRIPTION", "TAG", "TAG_VERSION",
             "UNIT_OF_MEASURE", "VALUE", "REPORT", "STATEMENT", "PERIOD_START_DATE",
             "PERIOD_END_DATE", "COVERED_QTRS", "METADATA"]

# The filters of the lab's revenue report.
REGULAR_FORMS = ["10-K", "10-Q"]
NET_SALES = "net sales"
PRODUCT_KEY = "ProductOrService"
DEFAULT_CIK = "0004071993"


# ---------------------------------------------------------------------------
# Typed views

def filing_index_view(docs: DataFrame) -> DataFrame:
    """Nine typed columns per filing index document, one row per document."""
    f = with_fields(spread(docs).withColumn("_ein_is_text", F.col("v").rlike(EIN_AS_TEXT)),
                    string_fields(F.col("v"), INDEX_KEYS),
                    ["source_file", "element_no", "_ein_is_text"])
    return f.select(
        "source_file", "element_no",
        F.col("CIK").alias("cik"),
        F.col("COMPANY_NAME").alias("company_name"),
        ein_value(F.col("EIN"), F.col("_ein_is_text")).alias("ein"),
        F.col("ADSH").alias("adsh"),
        as_timestamp(F.col("TIMESTAMP_ACCEPTED")).alias("timestamp_accepted"),
        as_date(F.col("FILED_DATE")).alias("filed_date"),
        F.col("FORM_TYPE").alias("form_type"),
        F.col("FISCAL_PERIOD").alias("fiscal_period"),
        F.col("FISCAL_YEAR").alias("fiscal_year"),
    )


# The EIN key followed by a JSON string value, in document text.
EIN_AS_TEXT = r'"EIN"\s*:\s*"'


def ein_value(text, is_text):
    """Employer id: a JSON integer, or a JSON string made only of digits; else NULL."""
    return F.when(is_text, F.when(text.rlike(r"^\d+$"), text.try_cast("bigint"))) \
        .otherwise(as_integer(text))


# Keys whose text is read as another type; the others stay text.
FACT_TYPES = {"REPORT": as_integer, "PERIOD_START_DATE": as_date, "PERIOD_END_DATE": as_date,
              "COVERED_QTRS": as_integer}


def fact_fields(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Typed columns, named in lower case, for the given document keys; other keys are not parsed.

    Metadata comes as ``metadata_v``, the parsed variant. The document and its
    embedded metadata text are each parsed once. Rows of ``filing_fact_view``, such as those
    a ``FactStore`` keeps, can take the place of documents; then only metadata text is parsed.
    """
    plain = [k for k in keys if k != "METADATA"]
    if "v" not in docs.columns:
        typed = docs.select("source_file", "element_no", *[k.lower() for k in keys])
        if len(plain) == len(keys):
            return typed
        parsed = with_columns_once(typed, {"_meta": wrap_json_text(F.col("metadata"))})
        return parsed.withColumn("metadata_v", unwrap_json_text(F.col("_meta"))).drop("metadata", "_meta")
    f = with_fields(spread(docs), string_fields(F.col("v"), keys), ["source_file", "element_no"])
    typed = [FACT_TYPES.get(k, lambda text: text)(F.col(k)).alias(k.lower()) for k in plain]
    if len(plain) == len(keys):
        return f.select("source_file", "element_no", *typed)
    f = with_columns_once(f, {"_meta": wrap_json_text(F.col("METADATA"))})
    return f.select("source_file", "element_no", *typed, unwrap_json_text(F.col("_meta")).alias("metadata_v"))


def filing_fact_view(docs: DataFrame) -> DataFrame:
    """Fourteen typed columns per fact document; metadata as sorted compact JSON text."""
    cols = fact_fields(docs, FACT_KEYS)
    return cols.select(*[c for c in cols.columns if c != "metadata_v"],
                       compact_json(F.col("metadata_v")).alias("metadata"))


def register_views(spark: SparkSession, index_docs: DataFrame, fact_docs: DataFrame,
                   index_name: str = "sec_filings_index_view",
                   fact_name: str = "sec_filings_attributes_view") -> None:
    """Expose both typed views to SQL under the given names."""
    filing_index_view(index_docs).createOrReplaceTempView(index_name)
    filing_fact_view(fact_docs).createOrReplaceTempView(fact_name)


def _product_facts(docs: DataFrame) -> DataFrame:
    """Fact columns plus ``qualifies`` and ``product`` from the metadata rule.

    A fact qualifies when its metadata is absent, JSON null or unparseable,
    or is an object whose only key is ``ProductOrService``; the product is
    that key's text with surrounding spaces trimmed.
    """
    cols = fact_fields(docs, FACT_KEYS)
    meta = F.col("metadata_v")
    return cols.withColumn(
        "qualifies", meta.isNull() | has_only_key(meta, PRODUCT_KEY)
    ).withColumn(
        "product", F.trim(F.try_variant_get(meta, f"$.{PRODUCT_KEY}", "string")))


def metadata_key_filter(docs: DataFrame) -> DataFrame:
    """Facts whose metadata is absent or names exactly one product, with the product."""
    return (_product_facts(docs).filter("qualifies")
            .select("source_file", "element_no", "product"))


# ---------------------------------------------------------------------------
# Document quality

def checked_facts(docs: DataFrame) -> DataFrame:
    """Fact documents with ``reason``: the first check they fail, or NULL if a typed reader can use them."""
    checked = with_columns_once(
        spread(docs.select("source_file", "element_no", "v")),
        {"p": parse_json_text(F.col("v")), "f": string_fields(F.col("v"), FACT_KEYS)})
    required = ["CIK", "ADSH", "MEASURE_DESCRIPTION", "VALUE", "PERIOD_END_DATE", "COVERED_QTRS"]
    missing = F.lit(False)
    for key in required:
        missing = missing | F.col(f"f.{key}").isNull()

    def bad_date(key: str):
        c = F.col(f"f.{key}")
        return c.isNotNull() & as_date(c).isNull()

    is_object = F.coalesce(F.schema_of_variant(F.col("p")).startswith("OBJECT"), F.lit(False))
    metadata = F.col("f.METADATA")
    reason = (F.when(~is_object, "not json")
              .when(missing, "missing key")
              .when(~F.col("f.VALUE").rlike(DECIMAL_SHAPE), "bad value")
              .when(bad_date("PERIOD_START_DATE") | bad_date("PERIOD_END_DATE"), "bad date")
              .when(metadata.isNotNull() & parse_json_text(metadata).isNull(), "bad metadata"))
    return (with_columns_once(checked, {"reason": reason})
            .select("source_file", "element_no", "v", "reason"))


def fact_document_validation(docs: DataFrame) -> DataFrame:
    """Fact documents a typed reader cannot use, with the first failing check."""
    return (checked_facts(docs).filter(F.col("reason").isNotNull())
            .select("source_file", "element_no", "reason"))


def quarantine_facts(docs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write documents that fail a check apart from the others; returns (quarantined, usable) tables.

    One write below ``path`` makes both: the folder ``usable=false`` is the
    quarantine, with each document's text and reason, and ``usable=true``
    holds the documents that every analysis can read.
    """
    checked = checked_facts(docs).withColumn("usable", F.col("reason").isNull())
    checked.write.partitionBy("usable").parquet(path)
    written = docs.sparkSession.read.schema(checked.schema).parquet(path)
    return (written.filter(~F.col("usable")).drop("usable"),
            written.filter("usable").select("source_file", "element_no", "v"))


def filing_fact_dedup(docs: DataFrame) -> DataFrame:
    """One row per distinct document text, with its copy count and first location."""
    return docs.groupBy("v").agg(
        F.min(F.struct("source_file", "element_no")).alias("first"),
        F.count("*").alias("copies"),
    ).select(F.col("first.source_file").alias("first_source_file"),
             F.col("first.element_no").alias("first_element_no"),
             "v", "copies")


def fact_index_orphans(fact_docs: DataFrame, index_docs: DataFrame) -> DataFrame:
    """(cik, adsh) pairs of facts that no index document describes, with their fact count."""
    facts = (fact_fields(fact_docs, ["CIK", "ADSH"])
             .filter(F.col("cik").isNotNull() & F.col("adsh").isNotNull())
             .groupBy("cik", "adsh").agg(F.count("*").alias("fact_rows")))
    index = filing_index_view(index_docs).select("cik", "adsh")
    return facts.join(index, ["cik", "adsh"], "left_anti")


def filing_timeliness(index_docs: DataFrame, fact_docs: DataFrame) -> DataFrame:
    """Days from each filing's latest reported period end to its filing date."""
    filings = (filing_index_view(index_docs)
               .select("cik", "adsh", "form_type", "filed_date")
               .filter(F.col("cik").isNotNull() & F.col("adsh").isNotNull()
                       & F.col("filed_date").isNotNull())
               .distinct())
    ends = (fact_fields(fact_docs, ["CIK", "ADSH", "PERIOD_END_DATE"])
            .filter(F.col("period_end_date").isNotNull())
            .groupBy("cik", "adsh").agg(F.max("period_end_date").alias("period_end")))
    return filings.join(ends, ["cik", "adsh"]).select(
        "cik", "adsh", "form_type", "filed_date", "period_end",
        F.datediff("filed_date", "period_end").alias("days_to_file"))


# ---------------------------------------------------------------------------
# Net sales: latest facts and quarterly values

SALES_KEYS = ["cik", "company_name", "measure_description", "period_start_date",
              "period_end_date", "covered_qtrs", "product"]


def sales_fact_rows(fact_docs: DataFrame) -> DataFrame:
    """Net-sales facts passing every fact-side filter, typed: the join's fact side."""
    return (_product_facts(fact_docs)
            .withColumn("amount", text_to_double(F.col("value")))
            .filter((F.lower("measure_description") == NET_SALES)
                    & F.col("qualifies")
                    & F.col("covered_qtrs").isin(1, 4)
                    & (F.col("amount") > 0))
            .select("cik", "adsh", "measure_description", "amount",
                    "period_start_date", "period_end_date", "covered_qtrs", "product"))


def regular_index_rows(index_docs: DataFrame) -> DataFrame:
    """Index rows of regular quarterly and annual filings: the join's index side."""
    return (filing_index_view(index_docs)
            .filter(F.col("form_type").isin(*REGULAR_FORMS))
            .select("cik", "adsh", "company_name", "form_type", "filed_date"))


def join_sales(facts: DataFrame, index: DataFrame) -> DataFrame:
    """Pair typed sales facts with their regular index rows on (cik, adsh)."""
    return facts.join(index, ["cik", "adsh"]).withColumnRenamed("amount", "value")


def sales_candidates(fact_docs: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Net-sales facts of regular filings that pass every filter, joined to their index row."""
    return join_sales(sales_fact_rows(fact_docs), regular_index_rows(index_docs))


def latest_of(candidates: DataFrame) -> DataFrame:
    """Latest candidate per sales key: latest filing, then greater accession number, then value."""
    latest = latest_per_key(candidates, SALES_KEYS, ["filed_date", "adsh", "value"],
                            ["adsh", "form_type", "filed_date", "value"])
    return latest.select("cik", "company_name", "adsh", "form_type", "filed_date",
                         "measure_description", "value", "period_start_date",
                         "period_end_date", "covered_qtrs", "product")


def latest_sales_facts(fact_docs: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Latest reported net-sales figure per filer, measure wording, period and product.

    The latest filing wins; ties go to the greater accession number, then
    the greater value.
    """
    return latest_of(sales_candidates(fact_docs, index_docs))


def quarterly_values(facts: DataFrame) -> DataFrame:
    """Quarterly values from latest facts: an annual row minus up to four rows before it.

    Rows of one filer, measure, product and calendar year of the period end
    are ordered by period end, with the annual row first on a shared end
    date. A quarter keeps its value; an annual row subtracts whatever
    precedes it in that order (NULL when nothing does).
    """
    w = (Window.partitionBy("cik", "measure_description", "product", F.year("period_end_date"))
         .orderBy("period_end_date", F.desc("covered_qtrs"), "company_name", "period_start_date"))
    earlier = F.sum("value").over(w.rowsBetween(-4, -1))
    qv = (F.when(F.col("covered_qtrs") == 1, F.col("value"))
          .when(F.col("covered_qtrs") == 4, F.col("value") - earlier))
    return facts.select("cik", "company_name", "measure_description", "product",
                        "period_end_date", "covered_qtrs", qv.alias("quarterly_value"))


def quarterly_sales(fact_docs: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Quarterly net sales per filer, deriving the last quarter from the annual total."""
    return quarterly_values(latest_sales_facts(fact_docs, index_docs))


def company_quarterly_sales(fact_docs: DataFrame, index_docs: DataFrame,
                            cik: str = DEFAULT_CIK) -> DataFrame:
    """The lab's revenue report: one filer's quarterly sales by product, then period."""
    facts = latest_sales_facts(fact_docs, index_docs).filter(F.col("cik") == cik)
    return (quarterly_values(facts)
            .select("company_name", "measure_description", "product",
                    "period_end_date", "quarterly_value")
            .orderBy(F.asc_nulls_last("product"), "period_end_date"))


def quarterly_sales_by_period(fact_docs: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Last fiscal quarter from the annual total minus the three quarters inside its period.

    Quarters are matched to the annual rows whose period contains them. To
    keep the match linear, both sides meet on the calendar years the annual
    period spans (at most two for a fiscal year) before the range check.
    """
    facts = materialize(latest_sales_facts(fact_docs, index_docs))
    series = ["cik", "measure_description", "product"]
    annual = (facts.filter(F.col("covered_qtrs") == 4)
              .select(*series, "period_start_date", "period_end_date",
                      F.col("value").alias("annual_value"))
              .distinct()
              .withColumn("bucket", F.explode(F.sequence(F.year("period_start_date"),
                                                         F.year("period_end_date")))))
    quarters = (facts.filter(F.col("covered_qtrs") == 1)
                .select(*[F.col(c).alias(f"q_{c}") for c in series],
                        F.col("period_start_date").alias("q_start"),
                        F.col("period_end_date").alias("q_end"),
                        F.col("value").alias("q_value"))
                .withColumn("q_bucket", F.year("q_end")))
    cond = ([annual[c].eqNullSafe(quarters[f"q_{c}"]) for c in series]
            + [annual["bucket"] == quarters["q_bucket"],
               quarters["q_start"] >= annual["period_start_date"],
               quarters["q_end"] < annual["period_end_date"]])
    inner = (annual.join(quarters, cond)
             .groupBy(*series, "period_start_date", "period_end_date", "annual_value")
             .agg(F.count("*").alias("n"), F.sum("q_value").alias("q_sum")))
    derived = inner.select(*series, "period_start_date", "period_end_date", "annual_value",
                           F.when(F.col("n") == 3, F.col("annual_value") - F.col("q_sum"))
                           .alias("derived"))
    keys = [*series, "period_start_date", "period_end_date"]
    joined = facts.alias("f").join(
        derived.alias("d"),
        [F.col(f"f.{c}").eqNullSafe(F.col(f"d.{c}")) for c in keys]
        + [F.col("f.value") == F.col("d.annual_value"), F.col("f.covered_qtrs") == 4],
        "left")
    qv = F.when(F.col("f.covered_qtrs") == 1, F.col("f.value")).otherwise(F.col("d.derived"))
    return joined.select(*[F.col(f"f.{c}") for c in ["cik", "company_name", "measure_description",
                                                     "product", "period_end_date", "covered_qtrs"]],
                         qv.alias("quarterly_value"))


# ---------------------------------------------------------------------------
# Further analyses of reported figures

FIGURE = ["tag", "unit_of_measure", "period_start_date", "period_end_date", "covered_qtrs", "metadata"]


def filing_amendment_changes(fact_docs: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Figures that an amendment reports with another value than the original filing of the same period.

    The original is the filer's earliest regular filing for the amendment's fiscal period. Only decimal numbers are
    compared, and of a figure that a filing reports several times the greatest. Repeated documents change nothing.
    """
    about = ["cik", "adsh", "form_type", "fiscal_year", "fiscal_period", "filed_date"]
    filings = filing_index_view(index_docs).select(*about).dropna().distinct()
    first = (filings.filter(F.col("form_type").isin(*REGULAR_FORMS)).groupBy("cik", "fiscal_year", "fiscal_period", "form_type")
             .agg(F.min(F.struct("filed_date", "adsh")).getField("adsh").alias("original_adsh"))
             .withColumn("form_type", F.concat("form_type", F.lit("/A"))))
    pairs = materialize(filings.join(first, ["cik", "fiscal_year", "fiscal_period", "form_type"]))
    # Both sides of the comparison read these figures, so they are parsed and written once.
    concerned = pairs.select("cik", F.explode(F.array("adsh", "original_adsh")).alias("adsh")).distinct()
    figures = materialize(filing_fact_view(fact_docs).filter(F.col("value").rlike(DECIMAL_SHAPE))
                          .join(concerned, ["cik", "adsh"], "left_semi")
                          .groupBy("cik", "adsh", *FIGURE).agg(F.max(F.col("value").cast("double")).alias("amount")))
    amended = pairs.join(figures, ["cik", "adsh"]).withColumnRenamed("amount", "amended_value")
    original = figures.select(*[F.col(c).alias(f"_{c}") for c in ["cik", "adsh", *FIGURE]], F.col("amount").alias("original_value"))
    same = [F.col("cik") == F.col("_cik"), F.col("original_adsh") == F.col("_adsh"), *[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FIGURE]]
    return amended.join(original, same).filter("original_value <> amended_value").select(
        *about, *FIGURE, "original_adsh", "original_value", "amended_value")


def fiscal_year_end_month(fact_docs: DataFrame) -> DataFrame:
    """Each filer's most frequent period-end month among its annual facts (ties: smaller)."""
    annual = (fact_fields(fact_docs, ["CIK", "PERIOD_END_DATE", "COVERED_QTRS"])
              .filter((F.col("covered_qtrs") == 4) & F.col("cik").isNotNull()
                      & F.col("period_end_date").isNotNull())
              .groupBy("cik", F.month("period_end_date").alias("m"))
              .agg(F.count("*").alias("n")))
    best = annual.groupBy("cik").agg(
        F.max(F.struct("n", (-F.col("m")).alias("neg_m"))).alias("best"),
        F.sum("n").alias("annual_facts"))
    return best.select("cik", (-F.col("best.neg_m")).cast("int").alias("fy_end_month"),
                       F.col("annual_facts").cast("bigint").alias("annual_facts"))


def product_share_of_sales(fact_docs: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Each product line's share of the consolidated annual net sales of the same period."""
    annual = materialize(latest_sales_facts(fact_docs, index_docs)
                         .filter(F.col("covered_qtrs") == 4))
    keys = ["cik", "measure_description", "period_end_date"]
    totals = (annual.filter(F.col("product").isNull())
              .groupBy(*keys).agg(F.max("value").alias("total")))
    return (annual.filter(F.col("product").isNotNull())
            .join(totals, keys, "left")
            .select("cik", "measure_description",
                    F.year("period_end_date").alias("year"), "period_end_date", "product",
                    "value", ratio(F.col("value"), F.col("total")).alias("share")))


def annual_product_sales(fact_docs: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Reported annual sales per product and year beside the sum of its reported quarters."""
    facts = latest_sales_facts(fact_docs, index_docs)
    is_q = F.col("covered_qtrs") == 1
    is_a = F.col("covered_qtrs") == 4
    out = facts.groupBy("cik", "measure_description", "product",
                        F.year("period_end_date").alias("year")).agg(
        F.max(F.when(is_a, F.struct("period_end_date", "value"))).alias("annual"),
        F.count_if(is_q).alias("quarters"),
        F.sum(F.when(is_q, F.col("value"))).alias("quarter_sum"))
    return out.select("cik", "measure_description", "product", "year",
                      F.col("annual.value").alias("annual_value"), "quarters", "quarter_sum")


def restatement_changes(fact_docs: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Figures whose value differs between the first and the latest filing reporting them."""
    facts = (filing_fact_view(fact_docs)
             .withColumn("amount", text_to_double(F.col("value")))
             .filter(F.col("amount").isNotNull()))
    index = filing_index_view(index_docs).select("cik", "adsh", "filed_date")
    figure = ["cik", "tag", "unit_of_measure", "period_start_date", "period_end_date",
              "covered_qtrs", "metadata"]
    joined = facts.join(index, ["cik", "adsh"])
    # Ascending order for the first filing; negated keys make max() pick it.
    out = joined.groupBy(*figure).agg(
        F.count_distinct("adsh").alias("filings"),
        F.min(F.struct("filed_date", "adsh", "amount")).alias("first"),
        F.max(F.struct("filed_date", "adsh", "amount")).alias("latest"))
    return (out.filter((F.col("filings") >= 2)
                       & (F.col("first.amount") != F.col("latest.amount")))
            .select(*figure, "filings",
                    F.col("first.amount").alias("first_value"),
                    F.col("latest.amount").alias("latest_value")))


def _year_earlier(d):
    """The same day one calendar year earlier; a month's last day maps to a last day."""
    back = F.add_months(d, -12)
    return F.when(d == F.last_day(d), F.last_day(back)).otherwise(back)


def sales_growth_yoy(fact_docs: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Quarterly sales against the same quarter a year earlier, per filer and product."""
    q = materialize(quarterly_sales(fact_docs, index_docs)
                    .filter((F.col("covered_qtrs") == 1) & F.col("quarterly_value").isNotNull()))
    series = ["cik", "measure_description", "product"]
    prior = (q.groupBy(*series, "period_end_date")
             .agg(F.max("quarterly_value").alias("prior_value"))
             .select(*[F.col(c).alias(f"p_{c}") for c in series],
                     F.col("period_end_date").alias("p_end"), "prior_value"))
    cond = ([q[c].eqNullSafe(prior[f"p_{c}"]) for c in series]
            + [prior["p_end"] == _year_earlier(q["period_end_date"])])
    return q.join(prior, cond, "left").select(
        *series, "period_end_date", "quarterly_value", "prior_value",
        ratio(F.col("quarterly_value"), F.col("prior_value")).alias("growth"))


def top_filers_by_annual_sales(fact_docs: DataFrame, index_docs: DataFrame,
                               top: int = 10) -> DataFrame:
    """The ``top`` filers by consolidated annual net sales in each calendar year."""
    annual = (latest_sales_facts(fact_docs, index_docs)
              .filter((F.col("covered_qtrs") == 4) & F.col("product").isNull())
              .groupBy("cik", F.year("period_end_date").alias("year"))
              .agg(F.max("value").alias("sales")))
    w = Window.partitionBy("year").orderBy(F.desc("sales"), "cik")
    ranked = (annual.withColumn("sales_rank", F.row_number().over(w))
              .filter(F.col("sales_rank") <= top))
    names = (filing_index_view(index_docs).filter(F.col("cik").isNotNull())
             .groupBy("cik").agg(F.min("company_name").alias("company_name")))
    return ranked.join(names, "cik", "left").select(
        "year", "sales_rank", "cik", "company_name", "sales")


def measure_wording_variants(fact_docs: DataFrame) -> DataFrame:
    """Measure descriptions of one filer that differ only in letter case."""
    facts = (fact_fields(fact_docs, ["CIK", "MEASURE_DESCRIPTION"])
             .filter(F.col("cik").isNotNull() & F.col("measure_description").isNotNull()))
    out = facts.groupBy("cik", F.lower("measure_description").alias("measure_key")).agg(
        F.sort_array(F.collect_set("measure_description")).alias("spellings"),
        F.count("*").alias("facts"))
    return out.filter(F.size("spellings") >= 2)


def approx_distinct_products(fact_docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct product lines per filer (HyperLogLog++)."""
    return (_product_facts(fact_docs)
            .filter(F.col("qualifies") & F.col("product").isNotNull())
            .groupBy("cik")
            .agg(F.approx_count_distinct("product", rsd).alias("products_estimate")))


def next_quarter_sales_forecast(fact_docs: DataFrame, index_docs: DataFrame) -> DataFrame:
    """Next-quarter net sales per filer, measure and product: seasonal naive times trend.

    The history is the quarterly series of ``quarterly_sales_by_period``
    (reported quarters plus the fourth quarter derived from the annual
    total). The forecast for the quarter after the latest one is the value
    of the same quarter a year earlier, scaled by the growth of the last
    four quarters over the four before them. Quarters are told apart by
    calendar distance from the latest one, so a missing quarter shifts no
    other. The trend factor is 1 unless all eight quarters are there; if the
    same quarter a year earlier is missing, the forecast is the mean of the
    quarters present.
    """
    series = ["cik", "measure_description", "product"]
    q = (quarterly_sales_by_period(fact_docs, index_docs)
         .filter(F.col("quarterly_value").isNotNull())
         .groupBy(*series, "period_end_date")
         .agg(F.max("quarterly_value").alias("v")))
    return forecast_next_quarter(q, series)


def forecast_next_quarter(quarters: DataFrame, series: list[str]) -> DataFrame:
    """Forecast from quarterly values (``period_end_date``, ``v``) per ``series``."""
    latest = F.max("period_end_date").over(Window.partitionBy(*series))
    # Fiscal quarters may end some days off a month's end, so distances are rounded to quarters.
    age = F.round(F.datediff(latest, "period_end_date") / (365.25 / 4)).cast("int")
    recent = (quarters.withColumn("last_end", latest).withColumn("age", age).filter(F.col("age") <= 7)
              .groupBy(*series, "last_end", "age").agg(F.max(F.struct("period_end_date", "v")).getField("v").alias("v")))
    agg = recent.groupBy(*series, "last_end").agg(
        F.count("*").alias("quarters_used"),
        F.sum(F.when(F.col("age") <= 3, F.col("v"))).alias("last4"),
        F.sum(F.when(F.col("age") > 3, F.col("v"))).alias("prev4"),
        F.max(F.when(F.col("age") == 3, F.col("v"))).alias("same_quarter"),
        F.avg("v").alias("mean_v"))
    trend = F.when(F.col("quarters_used") == 8,
                   F.coalesce(ratio(F.col("last4"), F.col("prev4")), F.lit(1.0))).otherwise(1.0)
    forecast = F.coalesce(F.col("same_quarter") * trend, F.col("mean_v"))
    return agg.select(*series,
                      F.last_day(F.add_months("last_end", 3)).alias("forecast_period_end"),
                      forecast.alias("forecast_value"),
                      F.col("quarters_used").cast("bigint").alias("quarters_used"))


def filings_per_filer_year(index_docs: DataFrame) -> DataFrame:
    """Per filer and fiscal year: filings by kind and the span of their filing dates.

    Counts distinct accession numbers, so repeated index documents count once.
    """
    idx = (filing_index_view(index_docs)
           .filter(F.col("cik").isNotNull() & F.col("adsh").isNotNull())
           .select("cik", "fiscal_year", "adsh", "form_type", "filed_date"))
    form = F.col("form_type")

    def count_of(cond):
        return F.count_distinct(F.when(cond, F.col("adsh")))

    return idx.groupBy("cik", "fiscal_year").agg(
        count_of(form == "10-K").alias("annual_reports"),
        count_of(form == "10-Q").alias("quarterly_reports"),
        count_of(form.endswith("/A")).alias("amendments"),
        count_of(form == "8-K").alias("current_reports"),
        F.count_distinct("adsh").alias("filings"),
        F.min("filed_date").alias("first_filed"),
        F.max("filed_date").alias("last_filed"))


# ---------------------------------------------------------------------------
# Jobs over the raw tables under ``root``

def _docs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "filing_fact_docs"), read_table(spark, root, "filing_index_docs")


def filing_index_view_job(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "filing_index_docs")
    view = filing_index_view(docs)
    view.createOrReplaceTempView("sec_filings_index_view")
    return view


def filing_fact_view_job(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "filing_fact_docs")
    view = filing_fact_view(docs)
    view.createOrReplaceTempView("sec_filings_attributes_view")
    return view


def fact_document_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine unusable fact documents; returns where each is and why."""
    quarantined, _ = quarantine_facts(read_table(spark, root, "filing_fact_docs"),
                                      fresh_dir(spark, "fact-quarantine"))
    return quarantined.select("source_file", "element_no", "reason")


def filing_fact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return filing_fact_dedup(read_table(spark, root, "filing_fact_docs"))


def fact_index_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_index_orphans(*_docs(spark, root))


def metadata_key_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return metadata_key_filter(read_table(spark, root, "filing_fact_docs"))


def filing_timeliness_job(spark: SparkSession, root: str) -> DataFrame:
    facts, index = _docs(spark, root)
    return filing_timeliness(index, facts)


def latest_sales_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_sales_facts(*_docs(spark, root))


def quarterly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return quarterly_sales(*_docs(spark, root))


def company_quarterly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return company_quarterly_sales(*_docs(spark, root))


def quarterly_sales_by_period_job(spark: SparkSession, root: str) -> DataFrame:
    return quarterly_sales_by_period(*_docs(spark, root))


def filing_amendment_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return filing_amendment_changes(read_table(spark, root, "filing_fact_docs"), read_table(spark, root, "filing_index_docs"))


def fiscal_year_end_month_job(spark: SparkSession, root: str) -> DataFrame:
    return fiscal_year_end_month(read_table(spark, root, "filing_fact_docs"))


def product_share_of_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return product_share_of_sales(*_docs(spark, root))


def annual_product_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return annual_product_sales(*_docs(spark, root))


def restatement_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return restatement_changes(*_docs(spark, root))


def sales_growth_yoy_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_growth_yoy(*_docs(spark, root))


def top_filers_by_annual_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return top_filers_by_annual_sales(*_docs(spark, root))


def measure_wording_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return measure_wording_variants(read_table(spark, root, "filing_fact_docs"))


def approx_distinct_products_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_products(read_table(spark, root, "filing_fact_docs"))


def filings_per_filer_year_job(spark: SparkSession, root: str) -> DataFrame:
    return filings_per_filer_year(read_table(spark, root, "filing_index_docs"))


def next_quarter_sales_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return next_quarter_sales_forecast(*_docs(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what the analyses above return; the tests compare them.

_INDEX_VIEW_BODY = r"""
SELECT source_file, element_no,
       v->>'$.CIK' AS cik,
       v->>'$.COMPANY_NAME' AS company_name,
       CASE WHEN json_type(v, '$.EIN') = 'VARCHAR'
            THEN CASE WHEN regexp_full_match(v->>'$.EIN', '[0-9]+')
                      THEN TRY_CAST(v->>'$.EIN' AS BIGINT) END
            WHEN regexp_full_match(v->>'$.EIN', '-?[0-9]+')
            THEN TRY_CAST(v->>'$.EIN' AS BIGINT) END AS ein,
       v->>'$.ADSH' AS adsh,
       CASE WHEN regexp_full_match(v->>'$.TIMESTAMP_ACCEPTED',
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN TRY_CAST(replace(v->>'$.TIMESTAMP_ACCEPTED', 'T', ' ') AS TIMESTAMP)
            END AS timestamp_accepted,
       CASE WHEN regexp_full_match(v->>'$.FILED_DATE', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(v->>'$.FILED_DATE' AS DATE) END AS filed_date,
       v->>'$.FORM_TYPE' AS form_type,
       v->>'$.FISCAL_PERIOD' AS fiscal_period,
       v->>'$.FISCAL_YEAR' AS fiscal_year
FROM filing_index_docs
"""

_FACT_VIEW_BODY = r"""
SELECT source_file, element_no,
       v->>'$.VARIABLE' AS variable,
       v->>'$.CIK' AS cik,
       v->>'$.ADSH' AS adsh,
       v->>'$.MEASURE_DESCRIPTION' AS measure_description,
       v->>'$.TAG' AS tag,
       v->>'$.TAG_VERSION' AS tag_version,
       v->>'$.UNIT_OF_MEASURE' AS unit_of_measure,
       v->>'$.VALUE' AS value,
       CASE WHEN regexp_full_match(v->>'$.REPORT', '-?[0-9]+')
            THEN TRY_CAST(v->>'$.REPORT' AS BIGINT) END AS report,
       v->>'$.STATEMENT' AS statement,
       CASE WHEN regexp_full_match(v->>'$.PERIOD_START_DATE', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(v->>'$.PERIOD_START_DATE' AS DATE) END AS period_start_date,
       CASE WHEN regexp_full_match(v->>'$.PERIOD_END_DATE', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(v->>'$.PERIOD_END_DATE' AS DATE) END AS period_end_date,
       CASE WHEN regexp_full_match(v->>'$.COVERED_QTRS', '-?[0-9]+')
            THEN TRY_CAST(v->>'$.COVERED_QTRS' AS BIGINT) END AS covered_qtrs,
       CASE WHEN json_valid(v->>'$.METADATA') THEN
         CASE WHEN json_type((v->>'$.METADATA')::JSON) = 'OBJECT' THEN
'{' || array_to_string(list_transform(list_sort(json_keys(v->>'$.METADATA')),
                 lambda k: to_json(k)::VARCHAR || ':'
                      || json(json_extract(v->>'$.METADATA', '$."' || k || '"'))::VARCHAR), ',')
             || '}'
         ELSE json(v->>'$.METADATA')::VARCHAR END END AS metadata,
       v->>'$.METADATA' AS metadata_text
FROM filing_fact_docs
"""

FILING_INDEX_VIEW_SQL = _INDEX_VIEW_BODY

FILING_FACT_VIEW_SQL = ("SELECT * EXCLUDE (metadata_text) FROM (" + _FACT_VIEW_BODY + ")")

_PRODUCT_FACTS = """
pf AS (
  SELECT *,
         metadata_text IS NULL OR NOT json_valid(metadata_text)
           OR (json_type(metadata_text::JSON) = 'OBJECT'
               AND json_keys(metadata_text) = ['ProductOrService']) AS qualifies,
         trim(CASE WHEN json_valid(metadata_text)
                   THEN json_extract_string(metadata_text, '$.ProductOrService') END, ' ') AS product
  FROM (""" + _FACT_VIEW_BODY + """))
"""

METADATA_KEY_FILTER_SQL = "WITH " + _PRODUCT_FACTS + """
SELECT source_file, element_no, product FROM pf WHERE qualifies
"""

FACT_DOCUMENT_VALIDATION_SQL = r"""
WITH d AS (
  SELECT source_file, element_no, v,
         json_valid(v) AND json_type(v::JSON) = 'OBJECT' AS is_obj
  FROM filing_fact_docs)
SELECT source_file, element_no, reason FROM (
  SELECT source_file, element_no,
    CASE WHEN NOT is_obj THEN 'not json'
         WHEN v->>'$.CIK' IS NULL OR v->>'$.ADSH' IS NULL OR v->>'$.MEASURE_DESCRIPTION' IS NULL
              OR v->>'$.VALUE' IS NULL OR v->>'$.PERIOD_END_DATE' IS NULL
              OR v->>'$.COVERED_QTRS' IS NULL THEN 'missing key'
         WHEN NOT regexp_full_match(v->>'$.VALUE', '-?[0-9]+(\.[0-9]+)?') THEN 'bad value'
         WHEN (v->>'$.PERIOD_START_DATE' IS NOT NULL AND
               (NOT regexp_full_match(v->>'$.PERIOD_START_DATE', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR TRY_CAST(v->>'$.PERIOD_START_DATE' AS DATE) IS NULL))
           OR (NOT regexp_full_match(v->>'$.PERIOD_END_DATE', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR TRY_CAST(v->>'$.PERIOD_END_DATE' AS DATE) IS NULL) THEN 'bad date'
         WHEN v->>'$.METADATA' IS NOT NULL AND NOT json_valid(v->>'$.METADATA') THEN 'bad metadata'
    END AS reason
  FROM d)
WHERE reason IS NOT NULL
"""

FILING_FACT_DEDUP_SQL = """
SELECT min_by(source_file, (source_file, element_no)) AS first_source_file,
       min_by(element_no, (source_file, element_no)) AS first_element_no,
       v, count(*) AS copies
FROM filing_fact_docs GROUP BY v
"""

FACT_INDEX_ORPHANS_SQL = """
WITH f AS (""" + _FACT_VIEW_BODY + """), i AS (""" + _INDEX_VIEW_BODY + """)
SELECT cik, adsh, count(*) AS fact_rows FROM f
WHERE cik IS NOT NULL AND adsh IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM i WHERE i.cik = f.cik AND i.adsh = f.adsh)
GROUP BY cik, adsh
"""

FILING_TIMELINESS_SQL = """
WITH f AS (""" + _FACT_VIEW_BODY + """), i AS (""" + _INDEX_VIEW_BODY + """),
filings AS (SELECT DISTINCT cik, adsh, form_type, filed_date FROM i
            WHERE cik IS NOT NULL AND adsh IS NOT NULL AND filed_date IS NOT NULL),
ends AS (SELECT cik, adsh, max(period_end_date) AS period_end FROM f
         WHERE period_end_date IS NOT NULL GROUP BY cik, adsh)
SELECT cik, adsh, form_type, filed_date, period_end,
       CAST(filed_date - period_end AS INTEGER) AS days_to_file
FROM filings JOIN ends USING (cik, adsh)
"""

_LATEST_SALES = "WITH " + _PRODUCT_FACTS + """,
i AS (""" + _INDEX_VIEW_BODY + """),
lsf AS (
  SELECT i.cik, i.company_name, i.adsh, i.form_type, i.filed_date, pf.measure_description,
         TRY_CAST(pf.value AS DOUBLE) AS value, pf.period_start_date, pf.period_end_date,
         pf.covered_qtrs, pf.product
  FROM pf JOIN i ON i.cik = pf.cik AND i.adsh = pf.adsh
  WHERE i.form_type IN ('10-K', '10-Q')
    AND lower(pf.measure_description) = 'net sales'
    AND pf.qualifies AND pf.covered_qtrs IN (1, 4)
    AND TRY_CAST(pf.value AS DOUBLE) > 0
  QUALIFY row_number() OVER (
    PARTITION BY i.cik, i.company_name, pf.measure_description, pf.period_start_date,
                 pf.period_end_date, pf.covered_qtrs, pf.product
    ORDER BY i.filed_date DESC NULLS LAST, i.adsh DESC NULLS LAST,
             TRY_CAST(pf.value AS DOUBLE) DESC) = 1)
"""

LATEST_SALES_FACTS_SQL = _LATEST_SALES + "SELECT * FROM lsf"

_QUARTERLY = _LATEST_SALES + """,
qs AS (
  SELECT cik, company_name, measure_description, product, period_end_date, covered_qtrs,
         CASE WHEN covered_qtrs = 1 THEN value
              WHEN covered_qtrs = 4 THEN value - sum(value) OVER (
                PARTITION BY cik, measure_description, product, year(period_end_date)
                ORDER BY period_end_date, covered_qtrs DESC, company_name NULLS FIRST,
                         period_start_date NULLS FIRST
                ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) END AS quarterly_value
  FROM lsf)
"""

QUARTERLY_SALES_SQL = _QUARTERLY + "SELECT * FROM qs"

COMPANY_QUARTERLY_SALES_SQL = _QUARTERLY + """
SELECT company_name, measure_description, product, period_end_date, quarterly_value
FROM qs WHERE cik = '0004071993'
ORDER BY product NULLS LAST, period_end_date
"""

QUARTERLY_SALES_BY_PERIOD_SQL = _LATEST_SALES + """
SELECT a.cik, a.company_name, a.measure_description, a.product, a.period_end_date, a.covered_qtrs,
       CASE WHEN a.covered_qtrs = 1 THEN a.value
            ELSE (SELECT CASE WHEN count(*) = 3 THEN a.value - sum(q.value) END
                  FROM lsf q
                  WHERE q.covered_qtrs = 1 AND q.cik = a.cik
                    AND q.measure_description = a.measure_description
                    AND q.product IS NOT DISTINCT FROM a.product
                    AND q.period_start_date >= a.period_start_date
                    AND q.period_end_date < a.period_end_date) END AS quarterly_value
FROM lsf a
"""

FISCAL_YEAR_END_MONTH_SQL = """
WITH f AS (""" + _FACT_VIEW_BODY + """),
m AS (SELECT cik, month(period_end_date) AS m, count(*) AS n FROM f
      WHERE covered_qtrs = 4 AND cik IS NOT NULL AND period_end_date IS NOT NULL
      GROUP BY ALL)
SELECT cik, CAST(arg_max(m, (n, -m)) AS INTEGER) AS fy_end_month,
       CAST(sum(n) AS BIGINT) AS annual_facts
FROM m GROUP BY cik
"""

PRODUCT_SHARE_OF_SALES_SQL = _LATEST_SALES + """,
a AS (SELECT * FROM lsf WHERE covered_qtrs = 4),
t AS (SELECT cik, measure_description, period_end_date, max(value) AS total
      FROM a WHERE product IS NULL GROUP BY ALL)
SELECT a.cik, a.measure_description, CAST(year(a.period_end_date) AS INTEGER) AS year,
       a.period_end_date, a.product, a.value,
       CASE WHEN t.total <> 0 THEN a.value / t.total END AS share
FROM a LEFT JOIN t USING (cik, measure_description, period_end_date)
WHERE a.product IS NOT NULL
"""

ANNUAL_PRODUCT_SALES_SQL = _LATEST_SALES + """
SELECT cik, measure_description, product, CAST(year(period_end_date) AS INTEGER) AS year,
       arg_max(value, (period_end_date, value)) FILTER (WHERE covered_qtrs = 4) AS annual_value,
       count(*) FILTER (WHERE covered_qtrs = 1) AS quarters,
       sum(value) FILTER (WHERE covered_qtrs = 1) AS quarter_sum
FROM lsf GROUP BY cik, measure_description, product, year(period_end_date)
"""

RESTATEMENT_CHANGES_SQL = """
WITH f AS (""" + _FACT_VIEW_BODY + """), i AS (""" + _INDEX_VIEW_BODY + """),
j AS (SELECT f.cik, f.tag, f.unit_of_measure, f.period_start_date, f.period_end_date,
             f.covered_qtrs, f.metadata, f.adsh, i.filed_date,
             TRY_CAST(f.value AS DOUBLE) AS amount
      FROM f JOIN i ON i.cik = f.cik AND i.adsh = f.adsh
      WHERE TRY_CAST(f.value AS DOUBLE) IS NOT NULL),
g AS (SELECT cik, tag, unit_of_measure, period_start_date, period_end_date, covered_qtrs, metadata,
             count(DISTINCT adsh) AS filings,
             arg_min(amount, (filed_date, adsh, amount)) AS first_value,
             arg_max(amount, (filed_date, adsh, amount)) AS latest_value
      FROM j GROUP BY ALL)
SELECT * FROM g WHERE filings >= 2 AND first_value <> latest_value
"""

SALES_GROWTH_YOY_SQL = _QUARTERLY + """,
q AS (SELECT * FROM qs WHERE covered_qtrs = 1 AND quarterly_value IS NOT NULL),
p AS (SELECT cik, measure_description, product, period_end_date, max(quarterly_value) AS prior_value
      FROM q GROUP BY ALL)
SELECT q.cik, q.measure_description, q.product, q.period_end_date, q.quarterly_value,
       p.prior_value,
       CASE WHEN p.prior_value <> 0 THEN q.quarterly_value / p.prior_value END AS growth
FROM q LEFT JOIN p
  ON p.cik = q.cik AND p.measure_description = q.measure_description
 AND p.product IS NOT DISTINCT FROM q.product
 AND p.period_end_date = CASE WHEN q.period_end_date = last_day(q.period_end_date)
                              THEN last_day(q.period_end_date - INTERVAL 12 MONTH)
                              ELSE q.period_end_date - INTERVAL 12 MONTH END
"""

TOP_FILERS_BY_ANNUAL_SALES_SQL = _LATEST_SALES + """,
s AS (SELECT cik, CAST(year(period_end_date) AS INTEGER) AS year, max(value) AS sales
      FROM lsf WHERE covered_qtrs = 4 AND product IS NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY sales DESC, cik) AS INTEGER)
                  AS sales_rank FROM s),
n AS (SELECT cik, min(company_name) AS company_name FROM i WHERE cik IS NOT NULL GROUP BY cik)
SELECT r.year, r.sales_rank, r.cik, n.company_name, r.sales
FROM r LEFT JOIN n USING (cik) WHERE r.sales_rank <= 10
"""

MEASURE_WORDING_VARIANTS_SQL = """
WITH f AS (""" + _FACT_VIEW_BODY + """)
SELECT cik, lower(measure_description) AS measure_key,
       list_sort(list_distinct(list(measure_description))) AS spellings, count(*) AS facts
FROM f WHERE cik IS NOT NULL AND measure_description IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT measure_description) >= 2
"""

FILINGS_PER_FILER_YEAR_SQL = """
WITH i AS (""" + _INDEX_VIEW_BODY + """)
SELECT cik, fiscal_year,
       count(DISTINCT adsh) FILTER (WHERE form_type = '10-K') AS annual_reports,
       count(DISTINCT adsh) FILTER (WHERE form_type = '10-Q') AS quarterly_reports,
       count(DISTINCT adsh) FILTER (WHERE ends_with(form_type, '/A')) AS amendments,
       count(DISTINCT adsh) FILTER (WHERE form_type = '8-K') AS current_reports,
       count(DISTINCT adsh) AS filings,
       min(filed_date) AS first_filed, max(filed_date) AS last_filed
FROM i WHERE cik IS NOT NULL AND adsh IS NOT NULL
GROUP BY cik, fiscal_year
"""
