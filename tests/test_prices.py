import pytest

from tessera.operators.sequence import PIECE, in_pieces
from tessera.plans import prices
from tessera.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    ("price_trend", prices.price_trend_job, prices.PRICE_TREND_SQL),
    ("volume_change", prices.volume_change_job, prices.VOLUME_CHANGE_SQL),
    ("price_latest_version", prices.price_latest_version_job, prices.PRICE_LATEST_VERSION_SQL),
    ("daily_bars_wide", prices.daily_bars_wide_job, prices.DAILY_BARS_WIDE_SQL),
    ("ticker_coverage", prices.ticker_coverage_job, prices.TICKER_COVERAGE_SQL),
    ("price_late_arrivals", prices.price_late_arrivals_job, prices.PRICE_LATE_ARRIVALS_SQL),
    ("price_gap_days", prices.price_gap_days_job, prices.PRICE_GAP_DAYS_SQL),
    ("price_monthly_returns", prices.price_monthly_returns_job, prices.PRICE_MONTHLY_RETURNS_SQL),
    ("price_rolling_volatility", prices.price_rolling_volatility_job,
     prices.PRICE_ROLLING_VOLATILITY_SQL),
    ("price_company_join_coverage", prices.price_company_join_coverage_job,
     prices.PRICE_COMPANY_JOIN_COVERAGE_SQL),
    ("price_bar_inconsistencies", prices.price_bar_inconsistencies_job,
     prices.PRICE_BAR_INCONSISTENCIES_SQL),
    ("price_trend_skewed_ticker", prices.price_trend_skewed_ticker_job, prices.PRICE_TREND_SKEWED_TICKER_SQL),
    ("price_max_drawdown", prices.price_max_drawdown_job, prices.PRICE_MAX_DRAWDOWN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql):
    for root in (sf001, odd):
        assert_same(job(spark, root), sql, root)


@pytest.fixture
def busy_day(spark):
    """A made-up feed in which one ticker has 3,000 rows on a single day, read in small pieces."""
    import datetime as dt
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    at = dt.datetime(2024, 1, 2)
    rows = [("HOT", prices.CLOSE, at.date(), float(n * 7919 % 1000 + 1), at + dt.timedelta(seconds=n)) for n in range(3000)]
    rows += [("COLD", prices.CLOSE, dt.date(2024, 1, d), float(d), at) for d in range(1, 5)]
    yield spark.createDataFrame(rows, "ticker string, variable_name string, date date, value double, loaded_at timestamp_ntz")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_a_busy_day_is_shared_out(spark, busy_day):
    pieces = in_pieces(busy_day, ["ticker"], ["date", "loaded_at"]).filter("ticker = 'HOT'").groupBy(PIECE).count().collect()
    assert len(pieces) > 4 and max(r["count"] for r in pieces) < 1000
    companies = spark.createDataFrame([("HOT", "Hot"), ("COLD", "Cold")], "primary_ticker string, company_name string")
    got = prices.price_trend(busy_day, companies, by_rows=True).filter("primary_ticker = 'HOT'").collect()
    values = [float(n * 7919 % 1000 + 1) for n in range(3000)]
    want = [(v, v / values[n - 1] if n else None, sum(values[max(0, n - 4):n + 1]) / min(n + 1, 5)) for n, v in enumerate(values)]
    assert sorted(map(str, [tuple(r)[3:] for r in got])) == sorted(map(str, want))


def test_drawdown_across_pieces(spark, busy_day):
    """Every pair of made-up closes, with equal peaks and troughs, a rising ticker and unusable values."""
    import datetime as dt
    day = [dt.date(2020, 1, 1) + dt.timedelta(days=n) for n in range(900)]
    closes = {"A": [(d, float(50 + n * 31 % 47)) for n, d in enumerate(day)], "UP": [(d, n + 1.0) for n, d in enumerate(day[:9])],
              "ONE": [(day[0], 1.0)], "BAD": [(day[0], 9.0), (day[1], 0.0), (day[2], float("inf")), (day[3], float("nan")), (day[4], 3.0)]}
    rows = [(t, prices.CLOSE, d, v, dt.datetime(2024, 1, 1)) for t, found in closes.items() for d, v in found]
    got = {r.ticker: tuple(r)[1:] for r in prices.price_max_drawdown(spark.createDataFrame(rows, busy_day.schema)).collect()}
    want = {}
    for t, found in closes.items():
        found = [(d, v) for d, v in found if 0 < v < float("inf")]
        pairs = [(b / a, e, d, a, b) for n, (d, a) in enumerate(found) for e, b in found[n + 1:]]
        if pairs:
            ratio, trough, peak, a, b = min(pairs)
            want[t] = (peak, trough, a, b, ratio)
    assert got == want and set(got) == {"A", "UP", "BAD"}


def test_zero_and_null_divisors(spark):
    # Made-up rows: a zero close, a NULL close and a ticker listed twice.
    import datetime as dt
    d = dt.date
    ts = dt.datetime
    series = spark.createDataFrame(
        [("AAA", "Post-Market Close", d(2024, 1, 1), 10.0, ts(2024, 1, 1, 1)),
         ("AAA", "Post-Market Close", d(2024, 1, 2), 0.0, ts(2024, 1, 2, 1)),
         ("AAA", "Post-Market Close", d(2024, 1, 3), 5.0, ts(2024, 1, 3, 1)),
         ("AAA", "Post-Market Close", d(2024, 1, 4), None, ts(2024, 1, 4, 1)),
         ("AAA", "Post-Market Close", d(2024, 1, 5), 20.0, ts(2024, 1, 5, 1)),
         ("ZZZ", "Post-Market Close", d(2024, 1, 1), 7.0, ts(2024, 1, 1, 1))],
        "ticker string, variable_name string, date date, value double, loaded_at timestamp_ntz")
    companies = spark.createDataFrame(
        [("AAA", "Acme"), ("AAA", "Acme B"), (None, "Unlisted")],
        "primary_ticker string, company_name string")
    rows = prices.price_trend(series, companies).orderBy("date", "company_name").collect()
    assert len(rows) == 10
    returns = [r.daily_return for r in rows]
    # Ordered by date then company name: the second listing follows the first
    # on the same date, so its previous value is that same close.
    assert returns == [None, 1.0, 0.0, None,   # 0 / 0 has a zero divisor
                       None, 1.0,              # previous close is 0
                       None, None,             # value is NULL
                       None, 1.0]              # previous value is NULL
    averages = [r.five_day_moving_avg_price for r in rows]
    # Five rows back, NULL values skipped.
    assert averages[6] == pytest.approx((0 + 0 + 5 + 5) / 4)
    assert averages[7] == pytest.approx((0 + 5 + 5) / 3)
    assert averages[8] == pytest.approx((5 + 5 + 20) / 3)


def test_approx_quantiles_rank_error(spark, sf001):
    series = read_table(spark, sf001, "price_series")
    approx = {r.ticker: r for r in prices.approx_return_quantiles(series).collect()}
    ratios = {}
    for r in prices.price_ratios(series).collect():
        ratios.setdefault(r.ticker, []).append(r.ratio)
    assert set(approx) == set(ratios)
    for ticker, values in ratios.items():
        values.sort()
        n = len(values)
        row = approx[ticker]
        assert row.n_ratios == n
        tol = max(1, int(0.01 * n))
        for q, got in ((0.5, row.median_ratio), (0.95, row.p95_ratio)):
            target = q * n
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - tol <= target <= hi + tol, (ticker, q, lo, hi, target)


def test_approx_active_tickers_error(spark, sf001, odd):
    for root in (sf001, odd):
        series = read_table(spark, root, "price_series")
        got = {r.date: r.tickers_estimate
               for r in prices.approx_daily_active_tickers(series).collect()}
        exact = dict(duck(root).execute(
            "SELECT date, count(DISTINCT ticker) FROM price_series GROUP BY date").fetchall())
        assert set(got) == set(exact)
        for day, n in exact.items():
            assert abs(got[day] - n) <= (1 if n < 30 else 0.03 * n), (day, got[day], n)


def test_chunked_windows_with_sparse_years(spark):
    # Made-up closes: some years hold fewer rows than the five-row frame, one
    # value is NULL and one date repeats with a correction.
    import datetime as dt
    rows = []
    values = iter([3.0, 5.0, None, 8.0, 1.0, 2.0, 4.0, 7.0, 9.0, 6.0, 10.0, 11.0])
    for year, days in [(2019, 1), (2020, 2), (2021, 1), (2022, 5), (2023, 1), (2024, 2)]:
        for d in range(days):
            rows.append(("AAA", "Post-Market Close", dt.date(year, 3, 1 + d), next(values),
                         dt.datetime(year, 3, 1 + d, 1)))
    rows.append(("AAA", "Post-Market Close", dt.date(2022, 3, 2), 12.0, dt.datetime(2022, 4, 1)))
    series = spark.createDataFrame(
        rows, "ticker string, variable_name string, date date, value double, loaded_at timestamp_ntz")
    companies = spark.createDataFrame([("AAA", "Acme"), ("AAA", "Acme B")],
                                      "primary_ticker string, company_name string")
    got = sorted((r.date, r.company_name, r.post_market_close, r.daily_return, r.five_day_moving_avg_price)
                 for r in prices.price_trend(series, companies).collect() if r.company_name == "Acme" and r.date.year < 2022)
    # Each close stands twice, once per company, so a row's previous row is often its own copy.
    assert got == [(dt.date(2019, 3, 1), "Acme", 3.0, None, 3.0),
                   (dt.date(2020, 3, 1), "Acme", 5.0, 5 / 3, 11 / 3),
                   (dt.date(2020, 3, 2), "Acme", None, None, 4.0),
                   (dt.date(2021, 3, 1), "Acme", 8.0, None, 6.0)]


def test_nearly_constant_returns_have_a_tiny_deviation(spark):
    # Made-up closes that grow by almost the same factor every day, across a year's end.
    import datetime as dt
    import math
    import statistics
    closes = [100 * 1.01 ** i + (1e-9 if i % 2 else 0) for i in range(40)]
    start = dt.date(2020, 12, 10)
    series = spark.createDataFrame(
        [("AAA", "Post-Market Close", start + dt.timedelta(days=i), c, dt.datetime(2021, 3, 1)) for i, c in enumerate(closes)],
        "ticker string, variable_name string, date date, value double, loaded_at timestamp_ntz")
    got = {r.date: r.rolling_vol_20 for r in prices.price_rolling_volatility(series).collect()}
    returns = [math.log(b / a) for a, b in zip(closes, closes[1:])]
    want = statistics.stdev(returns[-20:])
    assert got[start + dt.timedelta(days=39)] == pytest.approx(want, rel=1e-3)


def test_market_beta(spark):
    """Made-up closes, compared with the textbook formulas."""
    import datetime as dt
    import statistics
    closes = {"A": [10, 11, 12.1, 9, 9.9], "B": [5, 5, 6, 3, 4], "STILL": [7, 7, 7, 7, 7], "NEW": [3, 4]}
    rows = [(t, prices.CLOSE, dt.date(2023, 12, 30) + dt.timedelta(days=n), float(v), dt.datetime(2024, 2, 1)) for t, found in closes.items() for n, v in enumerate(found)]
    df = spark.createDataFrame(rows + rows[:3], "ticker string, variable_name string, date date, value double, loaded_at timestamp_ntz")
    moves = {t: [b / a for a, b in zip(found, found[1:])] for t, found in closes.items()}
    market = [statistics.fmean(m[n] for m in moves.values() if len(m) > n) for n in range(4)]
    got = {r.ticker: r for r in prices.price_market_beta(df).collect()}
    assert set(got) == {"A", "B", "STILL"} and got["STILL"].correlation is None and abs(got["STILL"].beta) < 1e-12
    for t in "AB":
        assert got[t].returns == 4
        assert abs(got[t].beta - statistics.covariance(moves[t], market) / statistics.variance(market)) < 1e-9
        assert abs(got[t].correlation - statistics.correlation(moves[t], market)) < 1e-9
