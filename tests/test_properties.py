import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from tessera.plans import filings, prices
from tessera.sources.tables import read_table

# Made-up field values built from the characters the escape rules care about.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\\\réx')), max_size=8)


def encode(value, quoted):
    """One field written by the staging rules: quoted with "" or unquoted with \\ escapes."""
    if value is None:
        return ""
    if quoted:
        return '"' + value.replace('"', '""') + '"'
    out = "".join("\\" + c if c in ",\\" else c for c in value)
    return "\\" + out if out.startswith('"') else out


def test_derived_fourth_quarter_completes_the_annual_total(spark, sf001):
    facts = read_table(spark, sf001, "filing_fact_docs")
    index = read_table(spark, sf001, "filing_index_docs")
    latest = filings.latest_sales_facts(facts, index).collect()
    derived = {(r.cik, r.measure_description, r.product, r.period_end_date): r.quarterly_value
               for r in filings.quarterly_sales_by_period(facts, index).collect()
               if r.covered_qtrs == 4 and r.quarterly_value is not None}
    assert derived
    checked = 0
    for a in latest:
        key = (a.cik, a.measure_description, a.product, a.period_end_date)
        if a.covered_qtrs != 4 or key not in derived:
            continue
        inner = [q.value for q in latest if q.covered_qtrs == 1 and q.cik == a.cik
                 and q.measure_description == a.measure_description and q.product == a.product
                 and q.period_start_date >= a.period_start_date
                 and q.period_end_date < a.period_end_date]
        if len(inner) == 3:
            assert derived[key] + sum(inner) == pytest.approx(a.value, rel=1e-9)
            checked += 1
    assert checked


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_push_filters(spark, sf001):
    trend = prices.price_trend_job(spark, sf001)
    plan = plan_of(trend)
    assert "PushedFilters: [IsNotNull(variable_name), EqualTo(variable_name,Post-Market Close)" in plan
    for df in (trend, filings.latest_sales_facts_job(spark, sf001),
               prices.price_rolling_volatility_job(spark, sf001)):
        text = plan_of(df)
        assert "PythonUDF" not in text and "EvalPython" not in text
    facts_plan = plan_of(filings.filing_fact_view_job(spark, sf001))
    assert facts_plan.count("from_json") == 1


def test_hot_groups_are_split_or_combined_before_the_shuffle(spark, sf001):
    series = read_table(spark, sf001, "price_series")
    companies = read_table(spark, sf001, "companies")
    chunked = plan_of(prices.price_trend(series, companies))
    # Windows partition by ticker and year, not by ticker alone.
    assert "windowspecdefinition(primary_ticker" in chunked and "_chunk" in chunked
    latest = plan_of(filings.latest_sales_facts_job(spark, sf001))
    assert "partial_max" in latest


# Made-up rows: small keys and orders with NULLs, so ties and NULL handling occur.
ROW = st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 3)),
                st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 9))


# Made-up sequences: few keys, sparse years, NULL values and repeated positions.
SEQ_ROW = st.tuples(st.sampled_from(["x", "y"]), st.integers(2000, 2006), st.integers(1, 3),
                    st.one_of(st.none(), st.floats(-5, 5, allow_nan=False).map(lambda f: round(f, 2))))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(SEQ_ROW, min_size=1, max_size=25), st.integers(0, 4))
def test_chunked_frames_match_single_window(spark, rows, k):
    from tessera.operators.sequence import with_window_values
    df = spark.createDataFrame([(g, y * 10 + d, y, v) for g, y, d, v in rows],
                               "g string, pos int, year int, v double")
    values = {"prev": lambda w: F.lag("v", 1).over(w),
              "total": lambda w: F.sum("v").over(w.rowsBetween(-k, 0)),
              "n": lambda w: F.count("v").over(w.rowsBetween(-k, 0))}

    def rounded(out):
        return sorted((r.g, r.pos, tuple((x is None, 0.0 if x is None else round(x, 6))
                                         for x in (r.v, r.prev, r.total, r.n))) for r in out.collect())

    whole = Window.partitionBy("g").orderBy("pos", "v")
    assert rounded(with_window_values(df, ["g"], ["pos", "v"], max(k, 1), F.col("year"), values)) == \
        rounded(df.select("*", *[f(whole).alias(n) for n, f in values.items()]))
