import json
import pytest

from tessera.plans import filings
from tessera.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    ("filing_index_view", filings.filing_index_view_job, filings.FILING_INDEX_VIEW_SQL),
    ("filing_fact_view", filings.filing_fact_view_job, filings.FILING_FACT_VIEW_SQL),
    ("metadata_key_filter", filings.metadata_key_filter_job, filings.METADATA_KEY_FILTER_SQL),
    ("fact_document_validation", filings.fact_document_validation_job,
     filings.FACT_DOCUMENT_VALIDATION_SQL),
    ("filing_fact_dedup", filings.filing_fact_dedup_job, filings.FILING_FACT_DEDUP_SQL),
    ("fact_index_orphans", filings.fact_index_orphans_job, filings.FACT_INDEX_ORPHANS_SQL),
    ("filing_timeliness", filings.filing_timeliness_job, filings.FILING_TIMELINESS_SQL),
    ("latest_sales_facts", filings.latest_sales_facts_job, filings.LATEST_SALES_FACTS_SQL),
    ("quarterly_sales", filings.quarterly_sales_job, filings.QUARTERLY_SALES_SQL),
    ("company_quarterly_sales", filings.company_quarterly_sales_job,
     filings.COMPANY_QUARTERLY_SALES_SQL),
    ("quarterly_sales_by_period", filings.quarterly_sales_by_period_job,
     filings.QUARTERLY_SALES_BY_PERIOD_SQL),
    ("fiscal_year_end_month", filings.fiscal_year_end_month_job, filings.FISCAL_YEAR_END_MONTH_SQL),
    ("product_share_of_sales", filings.product_share_of_sales_job,
     filings.PRODUCT_SHARE_OF_SALES_SQL),
    ("annual_product_sales", filings.annual_product_sales_job, filings.ANNUAL_PRODUCT_SALES_SQL),
    ("restatement_changes", filings.restatement_changes_job, filings.RESTATEMENT_CHANGES_SQL),
    ("sales_growth_yoy", filings.sales_growth_yoy_job, filings.SALES_GROWTH_YOY_SQL),
    ("top_filers_by_annual_sales", filings.top_filers_by_annual_sales_job,
     filings.TOP_FILERS_BY_ANNUAL_SALES_SQL),
    ("measure_wording_variants", filings.measure_wording_variants_job,
     filings.MEASURE_WORDING_VARIANTS_SQL),
    ("filings_per_filer_year", filings.filings_per_filer_year_job,
     filings.FILINGS_PER_FILER_YEAR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql):
    for root in (sf001, odd):
        assert_same(job(spark, root), sql, root)


def test_approx_distinct_products_error(spark, sf001, odd):
    for root in (sf001, odd):
        docs = read_table(spark, root, "filing_fact_docs")
        got = {r.cik: r.products_estimate
               for r in filings.approx_distinct_products(docs).collect()}
        exact = dict(duck(root).execute(
            "WITH " + filings._PRODUCT_FACTS + " SELECT cik, count(DISTINCT product) FROM pf "
            "WHERE qualifies AND product IS NOT NULL GROUP BY cik").fetchall())
        assert set(got) == set(exact)
        for cik, n in exact.items():
            assert abs(got[cik] - n) <= (1 if n < 20 else 0.05 * n), (cik, got[cik], n)


def test_ein_forms(spark):
    # Made-up index documents with each form of the employer id.
    docs = [('{"CIK":"1","EIN":12}',), ('{"CIK":"2","EIN":"0034"}',), ('{"CIK":"3","EIN":"-5"}',),
            ('{"CIK":"4","EIN":-5}',), ('{"CIK":"5","EIN":null}',), ('{"CIK":"6"}',),
            ('{"CIK":"7","EIN":"12-34"}',), ('{"CIK":"8","EIN":1.5}',)]
    df = spark.createDataFrame([("f", i, d) for i, (d,) in enumerate(docs)],
                               "source_file string, element_no bigint, v string")
    got = {r.cik: r.ein for r in filings.filing_index_view(df).collect()}
    assert got == {"1": 12, "2": 34, "3": None, "4": -5, "5": None, "6": None, "7": None,
                   "8": None}


def test_amendments_with_other_values(spark):
    """Made-up filings: two originals, an amendment with one changed figure, and one without an original."""
    def filing(adsh, form, day, year="2023"):
        return {"CIK": "1", "ADSH": adsh, "FORM_TYPE": form, "FISCAL_YEAR": year, "FISCAL_PERIOD": "FY", "FILED_DATE": f"2024-01-{day:02}"}

    def fact(adsh, tag, value, **other):
        return {"CIK": "1", "ADSH": adsh, "TAG": tag, "VALUE": value, "COVERED_QTRS": 4, **other}

    index = [filing("o2", "10-K", 5), filing("o1", "10-K", 2), filing("am", "10-K/A", 9), filing("lone", "10-K/A", 9, "2020"), filing("am", "10-K/A", 9)]
    tea = {"METADATA": '{"ProductOrService": "Tea"}'}
    facts = [fact("o1", "Sales", "10"), fact("o1", "Sales", "9"), fact("am", "Sales", "12"), fact("o1", "Cost", "1.50"), fact("am", "Cost", "1.5"),
             fact("o1", "Sales", "3", **tea), fact("am", "Sales", "4", **tea), fact("o1", "Tax", "N/A"), fact("am", "Tax", "4"), fact("lone", "Sales", "7"),
             fact("o2", "Cost", "77"), fact("am", "Sales", "12")]
    frames = [spark.createDataFrame([("f", n, json.dumps(d)) for n, d in enumerate(docs)], "source_file string, element_no long, v string")
              for docs in (facts, index)]
    got = sorted((r.adsh, r.tag, r.metadata or "", r.original_adsh, r.original_value, r.amended_value) for r in filings.filing_amendment_changes(*frames).collect())
    assert got == [("am", "Sales", "", "o1", 10.0, 12.0), ("am", "Sales", '{"ProductOrService":"Tea"}', "o1", 3.0, 4.0)]
