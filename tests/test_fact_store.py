"""The stored fact view after changes to single files; the documents are made up."""

import collections
import json
import os

from tessera.plans import fact_store, filings
from tessera.sources.tables import read_table

SCHEMA = "source_file string, element_no bigint, v string"


def fact(value, **other):
    return json.dumps({"CIK": "1", "ADSH": "a", "VALUE": value, "REPORT": 4.0, "METADATA": '{"ProductOrService": " Tea "}', **other})


def bag(rows):
    return collections.Counter(map(tuple, rows))


def test_only_changed_files_are_parsed(spark, tmp_path):
    store = fact_store.FactStore(spark, str(tmp_path))
    state = {"a": [fact("1"), fact("1"), fact("2")], "b": [fact("3")], "c": ["not json", fact("4")]}
    steps = [({}, {"a", "b", "c"}), ({}, set()), ({"b": [fact("5")]}, {"b"}), ({"a": None, "d": [fact("6")]}, {"d"}),
             ({"c": [fact("4"), "not json"]}, {"c"}), ({"a": [fact("1")], "b": None, "c": None, "d": None}, {"a"}), ({"a": None}, set())]
    for change, parsed in steps:
        state = {name: docs for name, docs in (state | change).items() if docs is not None}
        docs = spark.createDataFrame([(f, n, v) for f, found in state.items() for n, v in enumerate(found)], SCHEMA)
        before = set(os.listdir(tmp_path / "rows")) if (tmp_path / "rows").exists() else set()
        touched = store.refresh(docs)
        assert touched == len(parsed | {name for name, docs in change.items() if docs is None})
        written = [str(tmp_path / "rows" / new) for new in set(os.listdir(tmp_path / "rows")) - before]
        assert {r.source_file for path in written for r in spark.read.parquet(path).collect()} == parsed
        assert bag(fact_store.FactStore(spark, str(tmp_path)).read().collect()) == bag(filings.filing_fact_view(docs).collect())


def test_analyses_read_the_stored_rows(spark, sf001, tmp_path):
    index, docs = (read_table(spark, sf001, name) for name in ("filing_index_docs", "filing_fact_docs"))
    stored = fact_store.filing_fact_view_stored(spark, sf001, str(tmp_path))
    assert bag(stored.collect()) == bag(filings.filing_fact_view(docs).collect())
    assert bag(filings.latest_sales_facts(stored, index).collect()) == bag(filings.latest_sales_facts(docs, index).collect())
    written = len(os.listdir(tmp_path / "rows"))
    assert fact_store.filing_fact_view_stored(spark, sf001, str(tmp_path)).count() == docs.count()
    assert len(os.listdir(tmp_path / "rows")) == written


def test_whole_numbers_in_any_spelling(spark):
    """Integers may be written as a number or as text, with zeros behind the point or an exponent."""
    spellings = {"4": 4, "4.0": 4, '"4"': 4, '"4.0"': 4, "4e2": 400, "400e-2": 4, "4.5": None, '"4.5"': None, "4e-1": None, '"x"': None, "null": None,
                 "-0.0": 0, "99999999999999999999": None}
    docs = spark.createDataFrame([("f", n, '{"REPORT": %s}' % text) for n, text in enumerate(spellings)], SCHEMA)
    assert [r.report for r in filings.filing_fact_view(docs).orderBy("element_no").collect()] == list(spellings.values())
