"""Staged JSON-array files load whole: every file, every key, values as written."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.json import is_json_text, without_json_space
from tessera.plans.documents import load_json_documents
from tessera.plans.filings import quarantine_facts

# Made-up documents; the second file has keys that no other file has.
FILES = {
    "filings/a.json": [{"CIK": "1", "VALUE": "2"}, {"CIK": "2", "NOTE": None}],
    "filings/data_0_0_1.json.gz": [{"EXTRA": {"b": [1, 2]}, "odd key.`x`": "y"}, {}, {"CIK": "3"}],
}


def stage(folder):
    for name, docs in FILES.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        opened = gzip.open if name.endswith(".gz") else open
        with opened(path, "wt") as f:
            json.dump(docs, f)
    return {(name, i): doc for name, docs in FILES.items() for i, doc in enumerate(docs)}


def loaded(table):
    rows = table.collect()
    found = {(r.source_file, r.element_no): json.loads(r.doc) for r in rows}
    assert len(found) == len(rows)
    return found


def test_batch_load_keeps_every_key_and_file(spark, tmp_path):
    expected = stage(str(tmp_path / "stage"))
    assert loaded(load_json_documents(spark, str(tmp_path / "stage"), str(tmp_path / "table"))) == expected


def test_documents_keep_the_order_of_their_keys(spark, tmp_path):
    docs = [{"Z": "1", "B": "2"}, {"Z": "1", "M": "x", "B": "2", "A": "{\"B\": 1}"}, {"M": "1", "A": "2"}]
    with open(tmp_path / "a.json", "w") as f:
        json.dump(docs, f)
    got = load_json_documents(spark, str(tmp_path), str(tmp_path / "table")).orderBy("element_no").collect()
    assert [r.doc for r in got] == [json.dumps(d, separators=(",", ":")) for d in docs]


def test_json_text_is_checked_but_kept_as_written(spark):
    cases = {
        '{"b": 1.0, "a" : 1e2}': '{"b":1.0,"a":1e2}',
        '{"a": 1, "a": 2}': '{"a":1,"a":2}',
        '[ "x \\" y", "z" ]': '["x \\" y","z"]',
        '["a"] x': None, "['a']": None, "[NaN]": None, "1, 2": None, "": None, '["a"': None, "null": "null",
    }
    text = F.col("t")
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select(
        "t", F.when(is_json_text(text), without_json_space(text)).alias("c")).collect()
    assert {r.t: r.c for r in rows} == cases


def test_quarantine_splits_facts(spark, tmp_path):
    good = json.dumps({"CIK": "1", "ADSH": "a", "MEASURE_DESCRIPTION": "Net sales", "VALUE": "1.5",
                       "PERIOD_END_DATE": "2024-03-31", "COVERED_QTRS": 1})
    docs = spark.createDataFrame([("f", 0, good), ("f", 1, good.replace("1.5", "N/A")), ("f", 2, "{")],
                                 "source_file string, element_no bigint, v string")
    quarantined, usable = quarantine_facts(docs, str(tmp_path / "facts"))
    assert {(r.element_no, r.reason) for r in quarantined.collect()} == {(1, "bad value"), (2, "not json")}
    assert [r.v for r in usable.collect()] == [good]
    quarantined, usable = quarantine_facts(docs.filter("false"), str(tmp_path / "none"))
    assert quarantined.count() == usable.count() == 0
