import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.json import auto_date, auto_timestamp, parse_json_text


def test_date_and_timestamp_detection(spark):
    # Made-up date texts in several shapes, some invalid.
    rows = [("2024-03-05",), ("05/03/2024",), ("2024-02-30",), ("March",), (None,),
            ("2024-03-05 10:11:12.5",), ("2024-03-05T10:11:12",), ("05/03/2024 10:11",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(auto_date(F.col("t"), ["dd/MM/yyyy"]).alias("d"),
                    auto_timestamp(F.col("t"), ["dd/MM/yyyy HH:mm"]).alias("ts")).collect()
    assert [r.d for r in got[:5]] == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None]
    assert [r.ts for r in got[5:]] == [dt.datetime(2024, 3, 5, 10, 11, 12, 500000),
                                       dt.datetime(2024, 3, 5, 10, 11, 12),
                                       dt.datetime(2024, 3, 5, 10, 11)]


def test_strict_json_text(spark):
    # Made-up JSON texts, valid and broken.
    rows = [('["a"] x',), ('[ "a" , "b" ]',), ("{not json",), (" [1] ",), ('{"a":1,"a":2}',),
            ("1][",), ("1,2",), ("",), (None,), ('"x"',)]
    got = [r.c for r in spark.createDataFrame(rows, "t string").select(
        F.to_json(parse_json_text(F.col("t"))).alias("c")).collect()]
    assert got == [None, '["a","b"]', None, "[1]", None, None, None, None, None, '"x"']
