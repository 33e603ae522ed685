"""A backlog of files is taken in one micro-batch, so its cost follows what the files hold."""

import datetime as dt
import json
from tessera.streaming import  prices

FACT = {"CIK": "1", "ADSH": "a", "MEASURE_DESCRIPTION": "Net sales", "PERIOD_START_DATE": "2024-01-01",
        "PERIOD_END_DATE": "2024-03-31", "COVERED_QTRS": 1}
INDEX = {"CIK": "1", "ADSH": "a", "COMPANY_NAME": "One", "FORM_TYPE": "10-Q", "FILED_DATE": "2024-05-01"}


def stage(folder, files):
    (folder / "in").mkdir(parents=True)
    for n, docs in enumerate(files):
        (folder / "in" / f"{n}.json").write_text(json.dumps(docs))


def test_waiting_prices_are_applied_together(spark, tmp_path):
    day = dt.date(2024, 1, 2)
    for n in (3, 1, 2):
        row = ("A", "Close", day, float(n), dt.datetime(2024, 1, n + 2))
        spark.createDataFrame([row, row], prices.PRICE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    table = str(tmp_path / "current")
    prices.start_price_latest(spark, str(tmp_path / "feed"), table, str(tmp_path / "checkpoint")).awaitTermination()
    assert [(r.value, r.versions) for r in prices.read_current(spark, table).collect()] == [(3.0, 3)]
    assert prices.current_value_table(spark, table).tables.statements().count() == 1


def test_waiting_closes_are_applied_together(spark, tmp_path):
    day = dt.date(2024, 1, 2)
    for n in (1, 2):
        row = ("A", "Post-Market Close", day + dt.timedelta(n), float(n), dt.datetime(2024, 1, n + 3))
        spark.createDataFrame([row], prices.PRICE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    companies = spark.createDataFrame([("1", "One", "A")], "company_id string, company_name string, primary_ticker string")
    work = str(tmp_path / "tables")
    prices.start_price_trend(spark, str(tmp_path / "feed"), companies, work, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted((r.post_market_close, r.daily_return) for r in prices.read_trend(spark, work).collect()) == [(1.0, None), (2.0, 2.0)]
    assert prices.trend_table(spark, f"{work}/trend").tables.statements().count() == 1


def test_repeated_closes_need_no_state_of_their_own(spark, tmp_path):
    companies = spark.createDataFrame([("1", "One", "A")], "company_id string, company_name string, primary_ticker string")
    work, checkpoint = str(tmp_path / "tables"), tmp_path / "checkpoint"
    first, second, corrected = [("A", "Post-Market Close", dt.date(2024, 1, day), value, dt.datetime(2024, 1, at))
                                for day, value, at in ((2, 1.0, 3), (3, 4.0, 4), (2, 2.0, 5))]
    for rows in ([first, first, second], [first, corrected, second], [first]):
        spark.createDataFrame(rows, prices.PRICE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        prices.start_price_trend(spark, str(tmp_path / "feed"), companies, work, str(checkpoint)).awaitTermination()
    assert sorted((r.post_market_close, r.daily_return) for r in prices.read_trend(spark, work).collect()) == [(2.0, None), (4.0, 2.0)]
    assert [path.name for path in (checkpoint / "state").iterdir()] == ["0"]
