"""Market-price analyses over the long-format price feed.

The feed ``price_series`` holds one row per (ticker, variable_name, date)
figure as it arrived, including late rows, corrections (same key, later
``loaded_at``) and exact repeats. ``companies`` lists securities by
``primary_ticker``; it has no key, so a ticker may be listed twice.

Every per-ticker window partitions by the ticker, so rows shuffle once on
it; joins to ``companies`` leave the strategy to Spark, which broadcasts
the company list only while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import micros_between, ratio
from tessera.operators.latest import latest_per_key
from tessera.operators.sequence import PIECE, in_pieces, with_window_values
from tessera.sources.tables import read_table

# Variable names used in the feed.
OPEN = "Pre-Market Open"
HIGH = "All-Day High"
LOW = "All-Day Low"
CLOSE = "Post-Market Close"
VOLUME = "Nasdaq Volume"

MICROS_PER_DAY = 86_400_000_000


def _listed_series(series: DataFrame, companies: DataFrame, variable: str) -> DataFrame:
    """Rows of one variable joined to every company row listing the ticker exactly."""
    rows = series.filter(F.col("variable_name") == variable).select(
        "ticker", "date", "value", "loaded_at")
    meta = companies.select("primary_ticker", "company_name").filter(
        F.col("primary_ticker").isNotNull())
    return rows.join(meta, rows["ticker"] == meta["primary_ticker"], "inner")


TREND_ORDER = ["date", "loaded_at", "value", "company_name"]


def _before(column: str):
    """The previous row's ``column`` in a window."""
    return lambda window: F.lag(column, 1).over(window)


def price_trend(series: DataFrame, companies: DataFrame, rows: int = 5, by_rows: bool = False) -> DataFrame:
    """Closing price, its ratio to the previous close and its ``rows``-row average.

    One output row per joined (price row, company row) pair, ordered per
    ticker by date, arrival, value and company name (NULLs first). The ratio
    is a plain ratio (no ``- 1``); "five day" means five rows, so calendar
    gaps are ignored and the first rows average fewer values. Each ticker is
    windowed per calendar year (``tessera.operators.sequence``), or with ``by_rows`` per piece of equal row count,
    for feeds in which a ticker has too many rows a year for one task.
    """
    joined = _listed_series(series, companies, CLOSE)
    chunk = F.year("date")
    if by_rows:
        joined, chunk = in_pieces(joined, ["primary_ticker"], TREND_ORDER), F.col(PIECE)
    framed = with_window_values(joined, ["primary_ticker"], TREND_ORDER, max(rows - 1, 1), chunk, {
        "_previous": _before("value"),
        "_average": lambda window: F.avg("value").over(window.rowsBetween(1 - rows, 0))})
    return framed.select(
        "primary_ticker",
        "company_name",
        "date",
        F.col("value").alias("post_market_close"),
        ratio(F.col("value"), F.col("_previous")).alias("daily_return"),
        F.col("_average").alias("five_day_moving_avg_price"),
    )


def volume_change(series: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily exchange volume and its ratio to the previous row's volume, per listed ticker."""
    joined = _listed_series(series, companies, VOLUME)
    framed = with_window_values(joined, ["primary_ticker"], TREND_ORDER, 1, F.year("date"),
                                {"_previous": _before("value")})
    return framed.select(
        "primary_ticker",
        "company_name",
        "date",
        F.col("value").alias("nasdaq_volume"),
        ratio(F.col("value"), F.col("_previous")).alias("volume_change"),
    )


def price_latest_version(series: DataFrame) -> DataFrame:
    """One current value per (ticker, variable_name, date), applying late corrections.

    The value and ``loaded_at`` come from the row that arrived last; exact
    repeats share ``loaded_at`` and values, so they collapse. ``versions``
    counts the distinct arrival times of the key.
    """
    keys = ["ticker", "variable_name", "date"]
    out = series.groupBy(*keys).agg(
        F.max(F.struct("loaded_at", "value")).alias("_latest"),
        F.count_distinct("loaded_at").alias("versions"))
    return out.select(*keys, "_latest.value", "_latest.loaded_at", "versions")


def daily_bars_wide(series: DataFrame) -> DataFrame:
    """One row per (ticker, date) with open, high, low, close and volume columns."""
    current = price_latest_version(series)

    def pick(variable: str, name: str):
        return F.max(F.when(F.col("variable_name") == variable, F.col("value"))).alias(name)

    return current.groupBy("ticker", "date").agg(
        pick(OPEN, "open"), pick(HIGH, "high"), pick(LOW, "low"),
        pick(CLOSE, "close"), pick(VOLUME, "volume"))


def ticker_coverage(series: DataFrame) -> DataFrame:
    """Per ticker: date span, trading days present, rows, NULL values and corrected keys."""
    per_key = series.groupBy("ticker", "variable_name", "date").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_distinct("loaded_at").alias("arrivals"),
    )
    return per_key.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
        F.sum("rows").alias("rows"),
        F.sum("null_values").alias("null_values"),
        F.count_if(F.col("arrivals") > 1).alias("corrected_keys"),
    )


def price_late_arrivals(series: DataFrame, threshold_days: int = 3) -> DataFrame:
    """Per (ticker, variable) with late rows: their count and the worst delay in whole days.

    A row is late when it arrived more than ``threshold_days`` days after
    00:00 of its date.
    """
    delay = micros_between(F.col("date").cast("timestamp_ntz"), F.col("loaded_at"))
    late = series.select("ticker", "variable_name", delay.alias("delay")).filter(
        F.col("delay") > F.lit(threshold_days * MICROS_PER_DAY))
    return late.groupBy("ticker", "variable_name").agg(
        F.count("*").alias("late_rows"),
        F.floor(F.max("delay") / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_delay_days"),
    )


def price_gap_days(series: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` trading days without a close, inside a ticker's close span.

    Trading days are the distinct dates of the whole feed. They are numbered
    once; the numbering is a table of calendar days, bounded by the feed's
    date span rather than by its row count. Each ticker's close days are
    then compared with the previous close day in trading-day numbers.
    """
    trading = series.select("date").distinct()
    numbered = trading.select("date", F.row_number().over(Window.orderBy("date")).alias("day_no"))
    closes = (series.filter(F.col("variable_name") == CLOSE)
              .select("ticker", "date").distinct()
              .join(numbered, "date"))
    framed = with_window_values(closes, ["ticker"], ["day_no"], 1, F.year("date"), {"_previous": _before("day_no")})
    gaps = framed.select(
        "ticker",
        (F.col("_previous") + 1).alias("start_no"),
        (F.col("day_no") - 1).alias("end_no"),
    ).filter(F.col("end_no") - F.col("start_no") + 1 >= min_days)
    starts = numbered.select(F.col("day_no").alias("start_no"), F.col("date").alias("gap_start"))
    ends = numbered.select(F.col("day_no").alias("end_no"), F.col("date").alias("gap_end"))
    return (gaps.join(starts, "start_no").join(ends, "end_no")
            .select("ticker", "gap_start", "gap_end",
                    (F.col("end_no") - F.col("start_no") + 1).cast("bigint").alias("missing_days")))


def current_closes(series: DataFrame) -> DataFrame:
    """Current (corrected) non-null closing prices: (ticker, date, close)."""
    return (price_latest_version(series.filter(F.col("variable_name") == CLOSE))
            .filter(F.col("value").isNotNull())
            .select("ticker", "date", F.col("value").alias("close")))


def price_max_drawdown(series: DataFrame) -> DataFrame:
    """Each ticker's worst fall: the earlier and the later close between which its price lost most.

    The ratio is smallest against the highest close so far. That running maximum is found piece by piece: within a
    piece by a window, and for what lies before it by merging one summary a piece and ticker, so no ticker is
    sorted by a single task. Ties go to the earliest trough, then the earliest peak.
    """
    finite = (F.col("close") > 0) & (F.col("close") < float("inf"))
    closes = in_pieces(current_closes(series).filter(finite), ["ticker"], ["date"])
    # Of equal closes the earliest is the greatest.
    peak = F.struct("close", (-F.unix_date("date")).alias("age"), "date")
    within = Window.partitionBy("ticker", PIECE).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("ticker").orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    tops = (closes.groupBy("ticker", PIECE).agg(F.max(peak).alias("top"))
            .select("ticker", PIECE, F.max("top").over(earlier).alias("before")))
    pairs = (closes.withColumn("inside", F.max(peak).over(within)).join(tops, ["ticker", PIECE])
             .withColumn("peak", F.greatest("inside", "before")).filter(F.col("peak").isNotNull()))
    worst = pairs.groupBy("ticker").agg(F.min(F.struct(
        (F.col("close") / F.col("peak.close")).alias("worst_ratio"), F.col("date").alias("trough_date"),
        F.col("peak.date").alias("peak_date"), F.col("peak.close").alias("peak_close"), F.col("close").alias("trough_close"))).alias("w"))
    return worst.select("ticker", *[f"w.{c}" for c in ["peak_date", "trough_date", "peak_close", "trough_close", "worst_ratio"]])


def price_market_beta(series: DataFrame) -> DataFrame:
    """How strongly each ticker moves with the market: ``ticker, returns, beta, correlation``.

    A return is the ratio of a close to the ticker's previous one, and the market's return on a date is the mean over all
    tickers that have one then. Tickers with fewer than two returns are left out. ``beta`` is NULL where the market
    stood still on all of a ticker's dates, and ``correlation`` also where the ticker did.
    """
    finite = (F.col("close") > 0) & (F.col("close") < float("inf"))
    closes = with_window_values(current_closes(series).filter(finite), ["ticker"], ["date"], 1, F.year("date"), {"_previous": _before("close")})
    moves = closes.filter(F.col("_previous").isNotNull()).select("ticker", "date", ratio(F.col("close"), F.col("_previous")).alias("own"))
    # One row per calendar day.
    market = moves.groupBy("date").agg(F.avg("own").alias("market"))
    still, flat = F.min("market") == F.max("market"), F.min("own") == F.max("own")
    return (moves.join(market, "date").groupBy("ticker").agg(
        F.count("*").alias("returns"),
        F.when(~still, ratio(F.covar_pop("own", "market"), F.var_pop("market"))).alias("beta"),
        F.when(~still & ~flat, ratio(F.covar_pop("own", "market"), F.stddev_pop("own") * F.stddev_pop("market"))).alias("correlation"))
        .filter("returns >= 2"))


def price_monthly_returns(series: DataFrame) -> DataFrame:
    """Last close of each calendar month and its ratio to the previous month's last close."""
    closes = current_closes(series).withColumn("month", F.trunc("date", "month"))
    monthly = latest_per_key(closes, ["ticker", "month"], ["date"], ["close"])
    w = Window.partitionBy("ticker").orderBy("month")
    return monthly.select(
        "ticker", "month", F.col("close").alias("month_close"),
        ratio(F.col("close"), F.lag("close", 1).over(w)).alias("monthly_return"))


def price_rolling_volatility(series: DataFrame, window_rows: int = 20) -> DataFrame:
    """Daily log return of the close and its sample deviation over the last ``window_rows`` returns."""
    closes = with_window_values(current_closes(series), ["ticker"], ["date"], 1, F.year("date"),
                                {"_previous": _before("close")})
    prev = F.col("_previous")
    returns = closes.select(
        "ticker", "date", "close",
        F.when((F.col("close") > 0) & (prev > 0), F.log(F.col("close") / prev)).alias("log_return"))
    return with_window_values(returns, ["ticker"], ["date"], max(window_rows - 1, 1), F.year("date"), {
        "rolling_vol_20": lambda window: F.stddev_samp("log_return").over(window.rowsBetween(1 - window_rows, 0))})


def price_ratios(series: DataFrame) -> DataFrame:
    """Close-to-close ratios per ticker over the current closes: (ticker, date, ratio)."""
    framed = with_window_values(current_closes(series), ["ticker"], ["date"], 1, F.year("date"),
                                {"_previous": _before("close")})
    return (framed.select("ticker", "date", ratio(F.col("close"), F.col("_previous")).alias("ratio"))
            .filter(F.col("ratio").isNotNull()))


def approx_return_quantiles(series: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each ticker's daily close ratios.

    ``percentile_approx`` keeps a bounded sketch per ticker and merges
    partial sketches across tasks; its rank error is at most n/accuracy.
    """
    return price_ratios(series).groupBy("ticker").agg(
        F.count("*").alias("n_ratios"),
        F.percentile_approx("ratio", [0.5, 0.95], accuracy).alias("_q"),
    ).select("ticker", "n_ratios",
             F.col("_q")[0].alias("median_ratio"), F.col("_q")[1].alias("p95_ratio"))


def approx_daily_active_tickers(series: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct tickers with any figure, per trading day (HyperLogLog++)."""
    return series.groupBy("date").agg(
        F.approx_count_distinct("ticker", rsd).alias("tickers_estimate"))


def price_company_join_coverage(series: DataFrame, companies: DataFrame) -> DataFrame:
    """Per feed ticker: its rows, whether companies lists it exactly or loosely, and how often."""
    def loose(c):
        return F.upper(F.trim(c))

    tickers = series.groupBy("ticker").agg(F.count("*").alias("price_rows"))
    listed = companies.filter(F.col("primary_ticker").isNotNull())
    exact = listed.groupBy(F.col("primary_ticker").alias("ticker")).agg(
        F.count("*").alias("company_rows"))
    loose_keys = listed.select(loose(F.col("primary_ticker")).alias("loose_key")).distinct()
    return (tickers
            .join(exact, "ticker", "left")
            .join(loose_keys, loose(tickers["ticker"]) == loose_keys["loose_key"], "left")
            .select("ticker", "price_rows",
                    F.col("company_rows").isNotNull().alias("exact_match"),
                    F.col("loose_key").isNotNull().alias("loose_match"),
                    F.coalesce("company_rows", F.lit(0)).cast("bigint").alias("company_rows")))


def price_bar_inconsistencies(series: DataFrame) -> DataFrame:
    """Daily bars whose current figures contradict each other.

    A bar is flagged when its high is below its low, or its open or close
    lies outside [low, high]; only figures that are present are compared.
    ``issue`` names the first contradiction in that order.
    """
    bars = daily_bars_wide(series)
    low, high = F.col("low"), F.col("high")

    def outside(c):
        return (c < low) | (c > high)

    issue = (F.when(high < low, "high below low")
             .when(outside(F.col("open")), "open outside range")
             .when(outside(F.col("close")), "close outside range"))
    return (bars.select("ticker", "date", "open", "high", "low", "close", issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


# ---------------------------------------------------------------------------
# Jobs: read the raw tables under ``root`` and run one analysis.

def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def price_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return price_trend(*_tables(spark, root, "price_series", "companies"))


def price_trend_skewed_ticker_job(spark: SparkSession, root: str) -> DataFrame:
    """The price trend over figures republished through the day, where one ticker has a third of all rows."""
    return price_trend(read_table(spark, root, "price_updates"), read_table(spark, root, "companies"), by_rows=True)


def price_market_beta_job(spark: SparkSession, root: str) -> DataFrame:
    return price_market_beta(read_table(spark, root, "price_series"))


def price_max_drawdown_job(spark: SparkSession, root: str) -> DataFrame:
    return price_max_drawdown(read_table(spark, root, "price_series"))


def volume_change_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_change(*_tables(spark, root, "price_series", "companies"))


def price_latest_version_job(spark: SparkSession, root: str) -> DataFrame:
    return price_latest_version(read_table(spark, root, "price_series"))


def daily_bars_wide_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_bars_wide(read_table(spark, root, "price_series"))


def ticker_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return ticker_coverage(read_table(spark, root, "price_series"))


def price_late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return price_late_arrivals(read_table(spark, root, "price_series"))


def price_gap_days_job(spark: SparkSession, root: str) -> DataFrame:
    return price_gap_days(read_table(spark, root, "price_series"))


def price_monthly_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return price_monthly_returns(read_table(spark, root, "price_series"))


def price_rolling_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return price_rolling_volatility(read_table(spark, root, "price_series"))


def approx_return_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_return_quantiles(read_table(spark, root, "price_series"))


def approx_daily_active_tickers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_tickers(read_table(spark, root, "price_series"))


def price_bar_inconsistencies_job(spark: SparkSession, root: str) -> DataFrame:
    return price_bar_inconsistencies(read_table(spark, root, "price_series"))


def price_company_join_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return price_company_join_coverage(*_tables(spark, root, "price_series", "companies"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what the analyses above return; the tests compare them.

PRICE_TREND_SQL = """
SELECT c.primary_ticker, c.company_name, p.date, p.value AS post_market_close,
       CASE WHEN lag(p.value) OVER w <> 0 THEN p.value / lag(p.value) OVER w END AS daily_return,
       avg(p.value) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS five_day_moving_avg_price
FROM price_series p JOIN companies c ON p.ticker = c.primary_ticker
WHERE p.variable_name = 'Post-Market Close'
WINDOW w AS (PARTITION BY c.primary_ticker
             ORDER BY p.date, p.loaded_at, p.value NULLS FIRST, c.company_name NULLS FIRST)
"""

PRICE_TREND_SKEWED_TICKER_SQL = PRICE_TREND_SQL.replace("price_series", "price_updates")

PRICE_MAX_DRAWDOWN_SQL = """
WITH c AS (
  SELECT ticker, date, arg_max(struct_pack(v := value), loaded_at).v AS close
  FROM price_series WHERE variable_name = 'Post-Market Close' GROUP BY ticker, date),
p AS (SELECT * FROM c WHERE close > 0 AND isfinite(close))
SELECT ticker, peak_date, trough_date, peak_close, trough_close, worst_ratio FROM (
  SELECT a.ticker, a.date AS peak_date, b.date AS trough_date, a.close AS peak_close, b.close AS trough_close,
         b.close / a.close AS worst_ratio,
         row_number() OVER (PARTITION BY a.ticker ORDER BY b.close / a.close, b.date, a.date) AS place
  FROM p a JOIN p b ON a.ticker = b.ticker AND a.date < b.date)
WHERE place = 1
"""

VOLUME_CHANGE_SQL = """
SELECT c.primary_ticker, c.company_name, p.date, p.value AS nasdaq_volume,
       CASE WHEN lag(p.value) OVER w <> 0 THEN p.value / lag(p.value) OVER w END AS volume_change
FROM price_series p JOIN companies c ON p.ticker = c.primary_ticker
WHERE p.variable_name = 'Nasdaq Volume'
WINDOW w AS (PARTITION BY c.primary_ticker
             ORDER BY p.date, p.loaded_at, p.value NULLS FIRST, c.company_name NULLS FIRST)
"""

PRICE_LATEST_VERSION_SQL = """
WITH ranked AS (
  SELECT ticker, variable_name, date, value, loaded_at,
         row_number() OVER (PARTITION BY ticker, variable_name, date ORDER BY loaded_at DESC) AS rn
  FROM price_series),
versions AS (
  SELECT ticker, variable_name, date, count(DISTINCT loaded_at) AS versions
  FROM price_series GROUP BY ALL)
SELECT r.ticker, r.variable_name, r.date, r.value, r.loaded_at, v.versions
FROM ranked r JOIN versions v USING (ticker, variable_name, date)
WHERE r.rn = 1
"""

DAILY_BARS_WIDE_SQL = """
WITH cur AS (""" + PRICE_LATEST_VERSION_SQL + """)
SELECT ticker, date,
       max(value) FILTER (WHERE variable_name = 'Pre-Market Open') AS open,
       max(value) FILTER (WHERE variable_name = 'All-Day High') AS high,
       max(value) FILTER (WHERE variable_name = 'All-Day Low') AS low,
       max(value) FILTER (WHERE variable_name = 'Post-Market Close') AS close,
       max(value) FILTER (WHERE variable_name = 'Nasdaq Volume') AS volume
FROM cur GROUP BY ticker, date
"""

TICKER_COVERAGE_SQL = """
WITH k AS (
  SELECT ticker, variable_name, date, count(DISTINCT loaded_at) AS n
  FROM price_series GROUP BY ALL)
SELECT p.ticker, min(p.date) AS first_date, max(p.date) AS last_date,
       count(DISTINCT p.date) AS days, count(*) AS rows,
       count(*) FILTER (WHERE p.value IS NULL) AS null_values,
       (SELECT count(*) FROM k WHERE k.ticker = p.ticker AND k.n > 1) AS corrected_keys
FROM price_series p GROUP BY p.ticker
"""

PRICE_LATE_ARRIVALS_SQL = """
SELECT ticker, variable_name, count(*) AS late_rows,
       max(floor(epoch_us(loaded_at - CAST(date AS TIMESTAMP)) / 86400000000))::BIGINT AS max_delay_days
FROM price_series
WHERE loaded_at > CAST(date AS TIMESTAMP) + INTERVAL 3 DAY
GROUP BY ticker, variable_name
"""

PRICE_GAP_DAYS_SQL = """
WITH td AS (SELECT date, row_number() OVER (ORDER BY date) AS n
            FROM (SELECT DISTINCT date FROM price_series)),
cd AS (SELECT DISTINCT p.ticker, td.n FROM price_series p JOIN td USING (date)
       WHERE p.variable_name = 'Post-Market Close'),
g AS (SELECT ticker, lag(n) OVER (PARTITION BY ticker ORDER BY n) + 1 AS s, n - 1 AS e FROM cd)
SELECT g.ticker, a.date AS gap_start, b.date AS gap_end, (g.e - g.s + 1)::BIGINT AS missing_days
FROM g JOIN td a ON a.n = g.s JOIN td b ON b.n = g.e
WHERE g.e - g.s + 1 >= 3
"""

_CLOSES_SQL = """
closes AS (
  SELECT ticker, date, value AS close FROM (
    SELECT ticker, date, value,
           row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC) AS rn
    FROM price_series WHERE variable_name = 'Post-Market Close')
  WHERE rn = 1 AND value IS NOT NULL)
"""

PRICE_MONTHLY_RETURNS_SQL = "WITH " + _CLOSES_SQL + """,
m AS (SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS month_close
      FROM closes GROUP BY ALL)
SELECT ticker, month, month_close,
       CASE WHEN lag(month_close) OVER w <> 0 THEN month_close / lag(month_close) OVER w END
         AS monthly_return
FROM m WINDOW w AS (PARTITION BY ticker ORDER BY month)
"""

PRICE_ROLLING_VOLATILITY_SQL = "WITH " + _CLOSES_SQL + """,
r AS (SELECT ticker, date, close,
             CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END
               AS log_return
      FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, date, close, log_return,
       stddev_samp(log_return) OVER (PARTITION BY ticker ORDER BY date
                                     ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS rolling_vol_20
FROM r
"""

PRICE_COMPANY_JOIN_COVERAGE_SQL = """
SELECT p.ticker, count(*) AS price_rows,
       EXISTS (SELECT 1 FROM companies c WHERE c.primary_ticker = p.ticker) AS exact_match,
       EXISTS (SELECT 1 FROM companies c
               WHERE upper(trim(c.primary_ticker, ' ')) = upper(trim(p.ticker, ' '))) AS loose_match,
       (SELECT count(*) FROM companies c WHERE c.primary_ticker = p.ticker) AS company_rows
FROM price_series p GROUP BY p.ticker
"""

PRICE_BAR_INCONSISTENCIES_SQL = """
WITH bars AS (""" + DAILY_BARS_WIDE_SQL + """)
SELECT ticker, date, open, high, low, close,
       CASE WHEN high < low THEN 'high below low'
            WHEN open < low OR open > high THEN 'open outside range'
            WHEN close < low OR close > high THEN 'close outside range' END AS issue
FROM bars
WHERE (CASE WHEN high < low THEN 'high below low'
            WHEN open < low OR open > high THEN 'open outside range'
            WHEN close < low OR close > high THEN 'close outside range' END) IS NOT NULL
"""
