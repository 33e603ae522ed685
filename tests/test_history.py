import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import history
from tessera.sources.tables import read_table
from tests.history_reference import Replay
from tests.oracle import assert_same, duck

SCALES = ["sf0.1", "odd"]


def replay_of(root):
    con = duck(root)

    def rows(sql):
        res = con.execute(sql)
        names = [d[0] for d in res.description]
        return [dict(zip(names, r)) for r in res.fetchall()]

    return Replay(rows("SELECT * FROM statement_log"), rows("SELECT * FROM table_changes"))


def root_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def counter(rows):
    return collections.Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_current_state(spark, scale):
    root = root_of(scale)
    rp = replay_of(root)
    want = [(db, t, rid, *vals) for db in rp.databases()
            for t, rows in rp.live_rows(db, rp.end_seq(db)).items() for rid, vals in rows.items()]
    got = history.table_current_state_job(spark, root).collect()
    assert counter(got) == counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_before_statement_and_as_of(spark, scale):
    root = root_of(scale)
    rp = replay_of(root)
    want = []
    for s in rp.log:
        if s["execution_status"] == "SUCCESS" and s["query_type"] == "UPDATE":
            rows = rp.live_rows(s["database_name"], s["seq"] - 1).get(s["table_name"])
            for rid, vals in (rows or {}).items():
                want.append((s["query_id"], s["database_name"], s["table_name"], rid, *vals))
    assert counter(history.table_before_statement_job(spark, root).collect()) == counter(want)
    as_of = history.DEFAULT_AS_OF
    want = []
    for db in rp.databases():
        seqs = [s["seq"] for s in rp.log if s["database_name"] == db
                and s["execution_status"] == "SUCCESS" and s["start_time"] <= as_of]
        if seqs:
            for t, rows in rp.live_rows(db, max(seqs)).items():
                want += [(db, t, rid, *vals) for rid, vals in rows.items()]
    assert counter(history.table_as_of_time_job(spark, root).collect()) == counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_row_counts_over_time(spark, scale):
    root = root_of(scale)
    rp = replay_of(root)
    want = []
    for s in rp.log:
        if s["execution_status"] == "SUCCESS" and s["table_name"] is not None:
            rows = rp.live_rows(s["database_name"], s["seq"]).get(s["table_name"])
            want.append((s["query_id"], s["database_name"], s["table_name"], s["seq"],
                         s["query_type"], None if rows is None else len(rows)))
    got = history.table_row_counts_over_time_job(spark, root).collect()
    assert counter(got) == counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_clone_divergence(spark, scale):
    root = root_of(scale)
    rp = replay_of(root)
    want = []
    for db in rp.databases():
        live = rp.live_rows(db, rp.end_seq(db))
        clones = {s["table_name"]: s["source_table"] for s in rp.log if s["database_name"] == db
                  and s["execution_status"] == "SUCCESS" and s["query_type"] == "CLONE"}
        for c, src in clones.items():
            if c not in live or src not in live:
                continue
            a, b = live[c], live[src]
            for rid in set(a) | set(b):
                side = ("source_only" if rid not in a else "clone_only" if rid not in b
                        else "changed" if a[rid] != b[rid] else None)
                if side:
                    want.append((db, c, src, rid, side))
    assert counter(history.clone_divergence_job(spark, root).collect()) == counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_restore_clone_undrop_update(spark, scale):
    root = root_of(scale)
    rp = replay_of(root)
    company = history.COMPANY_TABLE
    restore, clone, update, undrop = [], [], [], []
    for db in rp.databases():
        end = rp.end_seq(db)
        live = rp.live_rows(db, end)
        if company in live:
            clone += [(db, rid, *v) for rid, v in live[company].items()]
            update += [(db, rid, v[0], "oops", v[2], v[3]) for rid, v in live[company].items()]
            bad = [s for s in rp.log if s["database_name"] == db
                   and s["execution_status"] == "SUCCESS" and s["query_type"] == "UPDATE"
                   and s["table_name"] == company and s["query_text"].startswith("UPDATE")]
            if bad:
                u = max(bad, key=lambda s: s["seq"])
                before = rp.live_rows(db, u["seq"] - 1).get(company, {})
                restore += [(db, *v) for v in before.values()]
        last = {}
        for s in rp.log:
            if (s["database_name"] == db and s["execution_status"] == "SUCCESS"
                    and s["query_type"] in ("DROP", "UNDROP")):
                last[s["table_name"]] = s
        for t, s in last.items():
            if s["query_type"] == "DROP":
                rows = rp.state(db, s["seq"] - 1)[0].get(t, {})
                undrop += [(db, t, rid, *v) for rid, v in rows.items()]
    assert counter(history.bad_update_restore_job(spark, root).collect()) == counter(restore)
    assert counter(history.company_clone_job(spark, root).collect()) == counter(clone)
    assert counter(history.update_column_job(spark, root).collect()) == counter(update)
    assert counter(history.table_undrop_job(spark, root).collect()) == counter(undrop)


def test_history_store_laws(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "statement_log")
    changes = read_table(spark, sf001, "table_changes")
    store = history.LabHistory.seeded(spark, str(tmp_path), log, changes)
    before = history.table_current_state(store.log(), store.changes()).collect()
    cloned = counter(history.apply_company_clone(store).collect())
    history.apply_update_column(store)
    # The clone does not see the update on its source, and reading before the
    # update still returns the old names.
    state = history.table_current_state(store.log(), store.changes()).collect()
    clone_rows = counter((r.database_name, r.row_id, r.company_id, r.company_name,
                          r.primary_ticker, r.security_status)
                         for r in state if r.table_name == history.CLONE_TABLE)
    assert clone_rows == cloned
    assert all(r.company_name == "oops" for r in state if r.table_name == history.COMPANY_TABLE)
    old = counter((r.database_name, r.table_name, r.row_id, r.company_id, r.company_name,
                   r.primary_ticker, r.security_status) for r in before)
    assert counter(r for r in old if r[1] == history.COMPANY_TABLE) == counter(
        tuple(r) for r in history.table_before_statement(store.log(), store.changes())
        .filter("table_name = 'company_metadata'").join(
            store.log().filter("user_name = 'tessera' AND query_type = 'UPDATE'")
            .select("query_id"), "query_id").drop("query_id").collect())
    # A write to the clone does not show in its source either.
    history.apply_update_column(store, "security_status", "Retired", history.CLONE_TABLE)
    after = history.table_current_state(store.log(), store.changes()).collect()
    assert counter(r for r in after if r.table_name == history.COMPANY_TABLE) == counter(
        r for r in state if r.table_name == history.COMPANY_TABLE)
    assert all(r.security_status == "Retired" for r in after
               if r.table_name == history.CLONE_TABLE)
    state = after
    # A change written without its statement row stays invisible.
    store.change_table.append(store.changes().limit(5).withColumn("seq", F.col("seq") + 10**9))
    assert counter(history.table_current_state(store.log(), store.changes()).collect()) == \
        counter(state)


@pytest.mark.parametrize("scale", SCALES)
def test_history_expire_law(spark, scale):
    root = root_of(scale)
    log = read_table(spark, root, "statement_log")
    changes = read_table(spark, root, "table_changes")
    compacted = history.history_expire(log, changes)
    b = {r.database_name: r.at_seq for r in history.seq_as_of(log, history.DEFAULT_CUTOFF).collect()}
    rp = replay_of(root)
    # BASE rows are the state at the cutoff.
    base = [tuple(r) for r in compacted.filter("change_type = 'BASE'").collect()]
    want = [(s, db, t, rid, "BASE", *v) for db, s in b.items()
            for t, rows in rp.live_rows(db, s).items() for rid, v in rows.items()]
    assert counter(base) == counter(want)
    # Later changes are kept unchanged.
    later = compacted.filter("change_type <> 'BASE'").count()
    assert later == sum(1 for r in duck(root).execute(
        "SELECT c.database_name, c.seq FROM table_changes c JOIN statement_log l "
        "ON l.database_name = c.database_name AND l.seq = c.seq "
        "WHERE l.execution_status = 'SUCCESS'").fetchall()
        if r[0] in b and r[1] > b[r[0]])


SQL_CASES = [
    ("session_recent_statements", history.session_recent_statements_job,
     history.SESSION_RECENT_STATEMENTS_SQL),
    ("last_update_statement", history.last_update_statement_job, history.LAST_UPDATE_STATEMENT_SQL),
    ("failed_statement_orphans", history.failed_statement_orphans_job,
     history.FAILED_STATEMENT_ORPHANS_SQL),
    ("user_session_activity", history.user_session_activity_job, history.USER_SESSION_ACTIVITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, sf001, odd, name, job, sql):
    for root in (sf001, odd):
        assert_same(job(spark, root), sql, root)


def test_expire_keeps_later_states_and_blocks_earlier_reads(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "statement_log")
    changes = read_table(spark, sf001, "table_changes")
    store = history.LabHistory.seeded(spark, str(tmp_path), log, changes)
    before_end = counter(history.table_current_state(log, changes).collect())
    b = {r.database_name: r.at_seq
         for r in history.seq_as_of(log, history.DEFAULT_CUTOFF).collect()}
    history.apply_history_expire(store)
    assert counter(history.table_current_state(store.log(), store.changes()).collect()) == \
        before_end
    # Every later statement sees the same table states as before compaction.
    later = (history.counting_statements(log).filter(F.col("table_name").isNotNull())
             .select(F.col("query_id").alias("point"), "database_name", "table_name",
                     F.col("seq").alias("at_seq")))
    later_rows = [r for r in later.collect() if r.database_name in b and r.at_seq > b[r.database_name]]
    pts = spark.createDataFrame(later_rows, later.schema)
    assert counter(store.state(pts).collect()) == counter(
        history.state_at(log, changes, pts).collect())
    early = [r for r in later.collect() if r.database_name in b and r.at_seq < b[r.database_name]]
    if early:
        with pytest.raises(ValueError):
            store.state(spark.createDataFrame(early[:1], later.schema))
    # A drop logged through the store hides the company table until undropped.
    history.apply_drop(store)
    state = history.table_current_state(store.log(), store.changes()).collect()
    assert not [r for r in state if r.table_name == history.COMPANY_TABLE]
    history.apply_table_undrop(store)
    state = history.table_current_state(store.log(), store.changes()).collect()
    assert counter(r for r in state if r.table_name == history.COMPANY_TABLE) == counter(
        r for r in before_end if r[1] == history.COMPANY_TABLE)


def test_table_dropped_at_expiry_can_be_undropped(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "statement_log")
    changes = read_table(spark, sf001, "table_changes")
    store = history.LabHistory.seeded(spark, str(tmp_path), log, changes)
    before = [r for r in history.table_current_state(log, changes).collect()
              if r.table_name == history.COMPANY_TABLE]
    history.apply_drop(store)
    history.apply_history_expire(store, dt.datetime(2100, 1, 1))
    state = history.table_current_state(store.log(), store.changes()).collect()
    assert not [r for r in state if r.table_name == history.COMPANY_TABLE]
    history.apply_table_undrop(store)
    state = history.table_current_state(store.log(), store.changes()).collect()
    assert counter(r for r in state if r.table_name == history.COMPANY_TABLE) == counter(before)



@pytest.fixture
def made_up(spark):
    """A made-up history: statements as text lines, each INSERT writing one row named after its number."""
    def build(*statements):
        log, changes = [], []
        for seq, said in enumerate(statements, 1):
            kind, table, *source = said.split()
            log.append((f"q{seq}", seq, "db", kind, said, table, source[0] if source and kind == "CLONE" else None, "SUCCESS"))
            if kind in ("COPY", "UPDATE", "CREATE_TABLE_AS_SELECT"):
                for row in source:
                    row_id, name = row.split("=")
                    changes.append((seq, "db", table, int(row_id), "UPDATE" if kind == "UPDATE" else "INSERT", "c", name, None, None))
        log = spark.createDataFrame(log, "query_id string, seq long, database_name string, query_type string, query_text string, "
                                         "table_name string, source_table string, execution_status string")
        for name, kind in (("session_id", "long"), ("user_name", "string"), ("start_time", "timestamp_ntz"),
                           ("end_time", "timestamp_ntz"), ("rows_affected", "long")):
            log = log.withColumn(name, F.lit("2025-01-01").cast(kind) if "time" in name else F.lit(None).cast(kind))
        return log, spark.createDataFrame(changes, "seq long, database_name string, table_name string, row_id long, change_type string, "
                                                   "company_id string, company_name string, primary_ticker string, security_status string")
    return build


CREATED_AGAIN = ["CREATE_TABLE t", "COPY t 1=old 2=old", "DROP t", "CREATE_TABLE t", "COPY t 7=new"]


@pytest.mark.parametrize("statements,want", [
    (CREATED_AGAIN, {1: "old", 2: "old"}), ([*CREATED_AGAIN, "DROP t"], {7: "new"}), (CREATED_AGAIN[:3], {1: "old", 2: "old"})])
@pytest.mark.parametrize("expired", [False, True])
def test_undrop_returns_the_rows_from_before_the_drop(spark, made_up, tmp_path, statements, want, expired):
    store = history.LabHistory.seeded(spark, str(tmp_path), *made_up(*statements))
    if expired:
        history.apply_history_expire(store, dt.datetime(2100, 1, 1))
    assert {r.row_id: r.company_name for r in history.table_undrop(store.log(), store.changes()).collect()} == want
    assert {r.row_id: r.company_name for r in history.apply_table_undrop(store).collect()} == want
    assert {r.row_id: r.company_name for r in history.table_current_state(store.log(), store.changes()).collect()} == want
    assert history.apply_table_undrop(store).collect() == []


def test_drop_keeps_rows_for_an_undrop(spark, made_up, tmp_path):
    store = history.LabHistory.seeded(spark, str(tmp_path), *made_up("CREATE_TABLE t", "COPY t 1=a 2=b", "CLONE u t"))
    assert [tuple(r) for r in history.apply_drop(store, "t").collect()] == [("db", "t", 2)]
    state = history.table_current_state(store.log(), store.changes()).collect()
    assert {(r.table_name, r.row_id) for r in state} == {("u", 1), ("u", 2)}
    assert history.apply_drop(store, "t").collect() == [] and history.apply_drop(store, "none").collect() == []
    assert {r.row_id for r in history.apply_table_undrop(store).collect()} == {1, 2}


@pytest.mark.parametrize("after,want", [
    ([], (3, 3, 3, False)), (["CREATE_TABLE_AS_SELECT company_metadata 7=a 8=a 9=b"], (3, 3, 0, True)),
    (["CREATE_TABLE_AS_SELECT company_metadata 7=a 8=b 9=b"], (3, 3, 1, False)),
    (["CREATE_TABLE_AS_SELECT company_metadata 6=x 7=a 8=a 9=b"], (3, 4, 0, False)), (["DROP company_metadata"], (3, 0, 3, False))])
def test_restore_audit(made_up, after, want):
    log, changes = made_up("CREATE_TABLE company_metadata", "COPY company_metadata 1=a 2=a 3=b",
                           "UPDATE company_metadata 1=oops 2=oops 3=oops", *after)
    assert [tuple(r) for r in history.update_restore_audit(log, changes).collect()] == [("db", "q3", *want)]
    assert history.update_restore_audit(log.filter("query_type <> 'UPDATE'"), changes).collect() == []


def test_undo_keeps_later_changes(spark, made_up, tmp_path):
    log, changes = made_up("CREATE_TABLE t", "COPY t 1=a 2=b 3=c 4=oops", "CLONE u t", "UPDATE t 1=oops 2=oops 3=oops 4=oops", "UPDATE u 1=x",
                           "COPY t 2=later 5=oops", "TRUNCATE_TABLE u", "DELETE t")
    gone = changes.filter("row_id = 3 AND seq = 4").withColumns({"seq": F.lit(8).cast("long"), "change_type": F.lit("DELETE")})
    store = history.LabHistory.seeded(spark, str(tmp_path), log, changes.unionByName(gone))
    want = {1: ("a", True), 2: ("later", False), 4: ("oops", False), 5: ("oops", False)}
    assert {r.row_id: (r.company_name, r.reverted) for r in history.apply_update_undo(store).collect()} == want
    now = history.table_current_state(store.log(), store.changes()).collect()
    assert {r.row_id: r.company_name for r in now} == {n: name for n, (name, _) in want.items()}
