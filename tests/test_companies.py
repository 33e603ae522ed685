import datetime as dt
import json
import os

import pytest

from tessera.plans import companies
from tessera.sources.tables import read_table
from tests import csv_reference
from tests.oracle import duck

COLUMNS = companies.COMPANY_COLUMNS


def company_rows(root):
    return duck(root).execute(f"SELECT {', '.join(COLUMNS)} FROM companies").fetchall()


def listing_elements(text):
    try:
        value = json.loads(text) if text is not None else None
    except ValueError:
        return []
    if not isinstance(value, list):
        return []
    return [v if isinstance(v, str) else json.dumps(v, separators=(",", ":")) for v in value]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_identity_groups_match_union_find(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = company_rows(root)
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for r in rows:
        keys = []
        if (r[3] or "").strip(" "):
            keys.append("t:" + r[3].strip(" ").upper())
        keys += ["g:" + e for e in listing_elements(r[9]) if e.strip(" ")]
        for k in keys:
            if k in owner:
                union(owner[k], r[0])
            else:
                owner[k] = r[0]
    want = {}
    for cid in parent:
        want[cid] = find(cid)
    sizes = {}
    for g in want.values():
        sizes[g] = sizes.get(g, 0) + 1
    got = {r.company_id: (r.group_id, r.group_size)
           for r in companies.security_identity_groups_job(spark, root).collect()}
    assert got == {c: (g, sizes[g]) for c, g in want.items()}


def test_identity_groups_chain(spark):
    # Made-up ids linked in a chain through alternating ticker and listing links.
    rows = [("e", "T1", '["X:1"]'), ("d", "t1 ", '["Y:1"]'), ("c", "T2", '["Y:1"]'),
            ("b", "T2", None), ("a", None, "not json"), ("f", None, None)]
    df = spark.createDataFrame(rows, "company_id string, primary_ticker string, global_tickers string")
    got = {r.company_id: (r.group_id, r.group_size)
           for r in companies.security_identity_groups(df).collect()}
    assert got == {"b": ("b", 4), "c": ("b", 4), "d": ("b", 4), "e": ("b", 4),
                   "a": ("a", 1), "f": ("f", 1)}


def winners_by_reference(root):
    con = duck(root)
    lines = con.execute("SELECT file_name, line_no, line FROM staged_company_lines").fetchall()
    modified = dict(con.execute(
        "SELECT file_name, max(last_modified) FROM staged_company_lines GROUP BY 1").fetchall())
    loaded, _ = csv_reference.load(lines)
    best = {}
    for r in loaded:
        if r[2] is None:
            continue
        rank = (modified[r[0]], r[0], r[1])
        if r[2] not in best or rank > best[r[2]][0]:
            best[r[2]] = (rank, tuple(r[2:]))
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_master_upsert_and_diff(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    master = company_rows(root)
    winners = winners_by_reference(root)
    want = sorted([r for r in master if r[0] not in winners] + list(winners.values()),
                  key=repr)
    got = sorted([tuple(r) for r in companies.company_master_upsert_job(spark, root).collect()],
                 key=repr)
    assert got == want
    status = {}
    for cid, w in winners.items():
        same = [m for m in master if m[0] == cid]
        status[cid] = "new" if not same else "same" if w in same else "changed"
    got_status = {r.company_id: r.status
                  for r in companies.staged_vs_master_diff_job(spark, root).collect()}
    assert got_status == status
    # Merging the same delivery again changes nothing.
    lines = read_table(spark, root, "staged_company_lines")
    once = companies.company_master_upsert(read_table(spark, root, "companies"), lines)
    twice = companies.company_master_upsert(once, lines)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()),
                                                                    key=repr)


def test_preview_limit_rows_come_from_table(spark, sf001):
    rows = [tuple(r) for r in companies.preview_limit_job(spark, sf001).collect()]
    table = company_rows(sf001)
    assert len(rows) == min(10, len(table))
    for r in rows:
        assert rows.count(r) <= table.count(r)


def test_blank_tickers_link_nothing(spark):
    rows = [("a", "", '[""]'), ("b", " ", '["", " "]'), ("c", "  ", '[" "]')]
    df = spark.createDataFrame(rows, "company_id string, primary_ticker string, global_tickers string")
    assert {r.group_size for r in companies.security_identity_groups(df).collect()} == {1}


def test_delivery_changes(spark):
    """Made-up deliveries: b was sent after c, one company is left out of a delivery, another has two lines in one."""
    files = {"csv/a": (1, ['1,Acme,,T', '2,Bolt,,,,,,,,"[""x"", ""y""]"', '3,Cord']),
             "csv/c": (2, ['1,"Acme",,t', '1,Acme Ltd,,T', '2,Bolt,,,,,,,,"[""x"",""y""]"', '4,New', ',None']),
             "csv/b": (3, ['1,Acme Ltd,,', '3,Cord ', '2,"open'])}
    lines = [(name, n, line, dt.datetime(2024, 1, day)) for name, (day, rows) in files.items() for n, line in enumerate(["header", *rows], 1)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string, last_modified timestamp_ntz")
    assert sorted(map(tuple, companies.company_delivery_changes(df).collect())) == [
        ("1", "csv/b", "primary_ticker", "csv/c", "T", None), ("1", "csv/c", "company_name", "csv/a", "Acme", "Acme Ltd"),
        ("3", "csv/b", "company_name", "csv/a", "Cord", "Cord ")]


def test_company_history(spark):
    """Made-up deliveries: a value returns, a company is left out, and two files are sent at the same time."""
    files = {"csv/1": (1, ["1,Acme", "2,Bolt"]), "csv/2": (2, ["1,Acme Ltd"]), "csv/3a": (3, ["1,Lost", "2,Bolt"]), "csv/3b": (3, ["1,Acme"])}
    lines = [(name, n, line, dt.datetime(2024, 1, day)) for name, (day, rows) in files.items() for n, line in enumerate(["header", *rows], 1)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string, last_modified timestamp_ntz")
    got = sorted((r.company_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.company_name) for r in companies.company_history(df).collect())
    assert got == [("1", 1, 2, "Acme"), ("1", 2, 3, "Acme Ltd"), ("1", 3, None, "Acme"), ("2", 1, None, "Bolt")]
