import calendar
import collections
import datetime as dt

import pytest

from tessera.plans import filings
from tessera.sources.tables import read_table


def month_end_after(d: dt.date, months: int) -> dt.date:
    m = d.month - 1 + months
    y, m = d.year + m // 12, m % 12 + 1
    return dt.date(y, m, calendar.monthrange(y, m)[1])


def test_forecast_matches_brute_force(spark, sf001):
    facts = read_table(spark, sf001, "filing_fact_docs")
    index = read_table(spark, sf001, "filing_index_docs")
    series = collections.defaultdict(dict)
    for r in filings.quarterly_sales_by_period(facts, index).collect():
        if r.quarterly_value is None:
            continue
        key = (r.cik, r.measure_description, r.product)
        d = r.period_end_date
        series[key][d] = max(series[key].get(d, r.quarterly_value), r.quarterly_value)
    got = {(r.cik, r.measure_description, r.product): r
           for r in filings.next_quarter_sales_forecast(facts, index).collect()}
    assert set(got) == set(series)
    for key, points in series.items():
        last = max(points)
        by_age = {round((last - d).days / 91.3125): points[d] for d in sorted(points)}
        recent = {age: v for age, v in by_age.items() if age <= 7}
        trend = 1.0
        if len(recent) == 8:
            prev4 = sum(recent[a] for a in range(4, 8))
            trend = sum(recent[a] for a in range(4)) / prev4 if prev4 else 1.0
        want = recent[3] * trend if 3 in recent else sum(recent.values()) / len(recent)
        row = got[key]
        assert row.quarters_used == len(recent)
        assert row.forecast_period_end == month_end_after(last, 3)
        assert row.forecast_value == pytest.approx(want, rel=1e-9)


def test_forecast_takes_the_same_quarter_of_last_year_when_one_is_missing(spark):
    # Made-up quarters: the fourth quarter of 2023 is missing, and the next one is Q3 2024.
    import datetime as dt
    rows = [("f", dt.date(2023, 6, 30), 20.0), ("f", dt.date(2023, 9, 30), 30.0),
            ("f", dt.date(2024, 3, 31), 50.0), ("f", dt.date(2024, 6, 30), 60.0)]
    quarters = spark.createDataFrame(rows, "cik string, period_end_date date, v double")
    (row,) = filings.forecast_next_quarter(quarters, ["cik"]).collect()
    assert (row.forecast_period_end, row.forecast_value, row.quarters_used) == (dt.date(2024, 9, 30), 30.0, 4)
