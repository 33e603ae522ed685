"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["price_series", "companies", "staged_company_lines", "filing_index_docs",
          "filing_fact_docs", "statement_log", "table_changes", "load_history",
          "price_updates", "company_delivery_lines"]


def duck(root: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in records)


def assert_same(spark_df, sql: str, root: str, ordered: bool = False):
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert spark_df.columns == names, (spark_df.columns, names)
    actual = spark_df.collect()
    if ordered:
        assert [tuple(canon(v) for v in r) for r in actual] == \
               [tuple(canon(v) for v in r) for r in expected]
        return
    a, e = rows_of(actual), rows_of(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}")
