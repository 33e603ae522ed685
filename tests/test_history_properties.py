import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.plans import history
from tests.history_reference import Replay

KINDS = ["CREATE_TABLE", "TRUNCATE_TABLE", "CLONE", "DROP", "UNDROP", "COPY", "UPDATE", "DELETE"]
# Made-up statements: a kind, a target table, whether it succeeded, and which rows it touches.
STATEMENT = st.tuples(st.sampled_from(KINDS), st.sampled_from(["t1", "t2"]),
                      st.booleans() | st.just(True), st.lists(st.integers(1, 6), max_size=3))

LOG_SCHEMA = ("query_id string, seq bigint, session_id bigint, database_name string, "
              "user_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
              "query_type string, query_text string, table_name string, source_table string, "
              "execution_status string, rows_affected bigint")
CHANGE_SCHEMA = ("seq bigint, database_name string, table_name string, row_id bigint, "
                 "change_type string, company_id string, company_name string, "
                 "primary_ticker string, security_status string")


def build(statements):
    log, changes = [], []
    t0 = dt.datetime(2025, 1, 1)
    for seq, (kind, table, ok, rows) in enumerate(statements, start=1):
        source = "t1" if kind == "CLONE" else None
        if kind == "CLONE":
            table = "t2"
        log.append((f"q{seq}", seq, 1, "db", "u", t0 + dt.timedelta(minutes=seq),
                    t0 + dt.timedelta(minutes=seq), kind, kind, table, source,
                    "SUCCESS" if ok else "FAILED_WITH_ERROR", None))
        change = {"COPY": "INSERT", "UPDATE": "UPDATE", "DELETE": "DELETE"}.get(kind)
        for rid in sorted(set(rows)) if change else []:
            changes.append((seq, "db", table, rid, change, f"c{rid}", f"n{seq}", "T", "Active"))
    return log, changes


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(STATEMENT, min_size=1, max_size=12))
def test_current_state_matches_replay(spark, statements):
    log_rows, change_rows = build(statements)
    log = spark.createDataFrame(log_rows, LOG_SCHEMA)
    changes = spark.createDataFrame(change_rows, CHANGE_SCHEMA)
    names = [f.split()[0] for f in LOG_SCHEMA.split(", ")]
    cnames = [f.split()[0] for f in CHANGE_SCHEMA.split(", ")]
    rp = Replay([dict(zip(names, r)) for r in log_rows], [dict(zip(cnames, r)) for r in change_rows])
    want = collections.Counter(
        ("db", t, rid, *vals) for t, rows in rp.live_rows("db", len(log_rows)).items()
        for rid, vals in rows.items())
    got = collections.Counter(tuple(r) for r in history.table_current_state(log, changes).collect())
    assert got == want
