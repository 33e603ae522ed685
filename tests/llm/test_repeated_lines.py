"""Repeated lines against a plain version that holds all documents in memory; the texts are made up."""

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import line_dedup, queries

SCHEMA = "doc_id long, text string, n_lines string, keep string"
FOOTER = "This line stands below every page of the site."


def expected(rows, min_chars=40, min_docs=5):
    """``rows`` are (id, text) with distinct ids."""
    holders = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(" \t\n\v\f\r").encode().lower().decode()].add(i)
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= min_chars and len(ids) >= min_docs}
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if gone.get(x.strip(" \t\n\v\f\r").encode().lower().decode(), i) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def documents():
    draw = random.Random(4)
    shared = [f"Shared line number {n} with {'é' * 9} and more words" for n in range(12)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, FOOTER), (4, f"\t {FOOTER.upper()}\r\n{FOOTER}\n")]
    for i in range(5, 400):
        lines = [f"own {i} {n} " + "x" * draw.randint(0, 60) for n in range(draw.randint(0, 5))]
        lines += draw.choices(shared[: 1 + i % 12], k=draw.randint(0, 4)) + [FOOTER] * (1 + (i % 7 == 0))
        draw.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    for n in range(4):  # Held by four documents only, or too short.
        rows.append((1000 + n, "Four documents hold this line and no other one does\n" + "é" * 39))
    return rows + [(2000, "é" * 39), (2001, "long\n" * 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in documents()], SCHEMA)


def kept(docs, **options):
    return line_dedup.keep_lines(docs, line_dedup.keep_bitmaps(docs, **options))


@pytest.mark.parametrize("partitions", [1, 8, 150])
def test_lines_stay_in_the_last_document(spark, docs, partitions):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in kept(docs).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == expected(documents())


def test_small_batches_of_one_frequent_line(spark, docs):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in kept(docs, min_docs=3).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == expected(documents(), min_docs=3)


def test_null_and_repeated_ids(spark):
    """A null id is the smallest, texts under one id are documents of their own, and a repeated row is one."""
    rows = [(None, FOOTER), (None, FOOTER + "\na"), (1, FOOTER), (1, FOOTER), (1, FOOTER + "\nb"), (2, FOOTER + "\nc")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in kept(frame, min_docs=5).collect())
    assert got == [(0, ""), (0, "a"), (1, ""), (1, ""), (1, "b"), (2, FOOTER + "\nc")]
    assert {r.text for r in kept(frame, min_docs=6).collect()} == {text for _, text in rows}


def test_bitmaps_hold_no_text_and_empty_table(spark, docs):
    row = line_dedup.keep_bitmaps(docs).filter("doc_id = 4").first()
    assert line_dedup.unpack(row.keep, row.n_lines).tolist() == [False, False, True] and row.n_dropped == 2
    assert kept(spark.createDataFrame([], SCHEMA)).collect() == []


def test_registered_digest(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in queries.repeated_lines(spark, str(tmp_path)).collect()}
    assert got == {i: (n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, (text, n, dropped) in expected(documents()).items()}
