"""The price feed load on made-up files whose dates are written in several ways."""

import datetime as dt

from tessera.plans import price_feed

HEADER = "ticker,variable_name,date,value,loaded_at\n"
FILES = {
    "us.csv": "A,Close,03/04/2021,1.5,2021-03-05 01:02:03\n"
              "A,Close,03/31/2021,2,2021-04-01T01:02:03.123456\n"  # Only this date tells the month's place.
              "A,Close,31/03/2021,2,2021-04-01 00:00:00\n",
    "uk.csv": "B,Close,03/04/2021,1e3,2021-03-05 01:02:03\nB,Close,13/04/2021,,\nB,Close,14/04/2021,-.5,\n",
    "long.csv": 'C," Close, adjusted ",04-Mar-2021,3,2021-03-05 01:02:03\n"","",,,\n',
    "bad.csv": "D,Close,2021-02-30,1,\nD,Close,2021-03-01,12d,\nD,Close,2021-03-01,1,2021-03-05 01:02:03Z\n"
               'D,"Close,2021-03-01,1,\nD,Close,2021-03-01,1,\n\nD,Close,2021-03-01,1,\n',
}


def test_each_file_has_its_own_format(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(HEADER + text)
    warehouse = str(tmp_path / "w")
    table = price_feed.load_price_feed(spark, str(tmp_path), r"[a-z]+\.csv", warehouse)
    assert table.schema == price_feed.FEED_SCHEMA
    day, at = dt.date, dt.datetime(2021, 3, 5, 1, 2, 3)
    want = [("A", "Close", day(2021, 3, 4), 1.5, at), ("A", "Close", day(2021, 3, 31), 2.0, dt.datetime(2021, 4, 1, 1, 2, 3, 123456)),
            ("B", "Close", day(2021, 4, 3), 1000.0, at), ("B", "Close", day(2021, 4, 13), None, None),
            ("B", "Close", day(2021, 4, 14), -0.5, None), ("C", " Close, adjusted ", day(2021, 3, 4), 3.0, at),
            (None, None, None, None, None), ("D", "Close", day(2021, 3, 1), 1.0, None), ("D", "Close", day(2021, 3, 1), 1.0, None)]
    assert sorted(map(str, table.collect())) == sorted(str(spark.createDataFrame([w], table.schema).first()) for w in want)
    bad = {(r.file_name, r.line_no): r.reason for r in price_feed.rejected_lines(spark, warehouse).collect()}
    assert bad == {("us.csv", 4): "unreadable date", ("bad.csv", 2): "unreadable date", ("bad.csv", 3): "unreadable value",
                   ("bad.csv", 4): "unreadable loaded_at", ("bad.csv", 5): "bad quoting"}


def test_lines_are_not_gathered_by_file(spark):
    lines = spark.createDataFrame([("a.csv", n, f"A,Close,2021-03-{n:02},1,") for n in range(1, 30)], "file_name string, line_no long, line string")
    parsed = price_feed.parse_feed(lines)
    joins = [line for line in parsed._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0]
    assert parsed.filter("reason IS NULL").count() == 28
