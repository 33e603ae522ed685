"""Table-history jobs: current state, time travel, restore, clone, undrop, expiry.

All jobs read the statement log and the row versions (see
``tessera.operators.history`` for the state rule). Jobs that change a
table (update, restore, clone, undrop) do it the way the history is kept:
by appending row versions and then one statement row per change to a
``LabHistory`` store. Row versions of a statement only count once its
statement row is written, so the statement row is the commit and a job
stopped in between leaves no visible trace.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.history import (
    START_TYPES, STATE_COLUMNS, VALUE_COLUMNS, counting_changes, counting_statements, end_points,
    known_tables, last_seq, live_points, point_id, state_at, table_events, table_status)
from tessera.operators.intervals import interval_join
from tessera.operators.parallel import materialize
from tessera.operators.versioned import VersionedTable
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

COMPANY_TABLE = "company_metadata"
CLONE_TABLE = "company_metadata_copy"
DEFAULT_AS_OF = datetime(2025, 6, 15, 12, 0, 0)
DEFAULT_CUTOFF = datetime(2025, 6, 16, 0, 0, 0)
LOG_COLUMNS = ["query_id", "seq", "session_id", "database_name", "user_name", "start_time",
               "end_time", "query_type", "query_text", "table_name", "source_table",
               "execution_status", "rows_affected"]
CHANGE_COLUMNS = ["seq", "database_name", "table_name", "row_id", "change_type", *VALUE_COLUMNS]


def wall_clock(moment: datetime) -> Column:
    """A timestamp-without-zone literal, independent of any session or process time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


# ---------------------------------------------------------------------------
# Reads

def table_current_state(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Every table as it stands after its database's last statement."""
    return state_at(log, changes, end_points(log)).select(
        "database_name", "table_name", *STATE_COLUMNS)


def counting_updates(log: DataFrame) -> DataFrame:
    return counting_statements(log).filter(F.col("query_type") == "UPDATE")


def table_before_statement(log: DataFrame, changes: DataFrame) -> DataFrame:
    """For every successful UPDATE, its table as it was just before it."""
    points = counting_updates(log).select(
        F.col("query_id").alias("point"), "database_name", "table_name",
        (F.col("seq") - 1).alias("at_seq"))
    return state_at(log, changes, points).select(
        F.col("point").alias("query_id"), "database_name", "table_name", *STATE_COLUMNS)


def seq_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Per database, the last counting statement started at or before ``as_of``."""
    return (counting_statements(log).filter(F.col("start_time") <= wall_clock(as_of))
            .groupBy("database_name").agg(F.max("seq").alias("at_seq")))


def tables_at(log: DataFrame, seqs: DataFrame) -> DataFrame:
    """Points for every known table of each database at the given seq."""
    return (known_tables(log).join(seqs, "database_name")
            .select(point_id("database_name", "table_name").alias("point"),
                    "database_name", "table_name", "at_seq"))


def table_as_of_time(log: DataFrame, changes: DataFrame,
                     as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every table as it was at a point in time."""
    return state_at(log, changes, tables_at(log, seq_as_of(log, as_of))).select(
        "database_name", "table_name", *STATE_COLUMNS)


def session_recent_statements(log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent statements of every session, newest first.

    A top-n per session: Catalyst plans a partial group limit before the
    shuffle, so each task sends at most n rows per session.
    """
    w = Window.partitionBy("session_id").orderBy(F.desc("start_time"), F.desc("seq"))
    return (log.withColumn("recency", F.row_number().over(w))
            .filter(F.col("recency") <= n)
            .select("session_id", "recency", "query_id", "start_time", "query_text"))


def last_update_statement(log: DataFrame, n: int = 5) -> DataFrame:
    """Per session, the latest statement starting with UPDATE among its ``n`` most recent."""
    w = Window.partitionBy("session_id").orderBy(F.desc("start_time"), F.desc("seq"))
    recent = (log.withColumn("recency", F.row_number().over(w))
              .filter((F.col("recency") <= n) & F.col("query_text").startswith("UPDATE")))
    best = recent.groupBy("session_id").agg(
        F.max(F.struct("start_time", "seq", "query_id")).alias("b"))
    return best.select("session_id", F.col("b.query_id").alias("query_id"),
                       F.col("b.start_time").alias("start_time"))


def failed_statement_orphans(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Row versions whose statement did not succeed (or is not logged)."""
    ok = counting_statements(log).select("database_name", "seq")
    status = log.groupBy("database_name", "seq").agg(F.max("execution_status").alias("status"))
    return (changes.join(ok, ["database_name", "seq"], "left_anti")
            .join(status, ["database_name", "seq"], "left")
            .select("seq", "database_name", "table_name", "row_id", "change_type", "status"))


def user_session_activity(log: DataFrame) -> DataFrame:
    """Per user: sessions, statements, failures, writes and active span."""
    return log.groupBy("user_name").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count("*").alias("statements"),
        F.count_if(F.col("execution_status") != "SUCCESS").alias("failed"),
        F.count_if(F.col("table_name").isNotNull()).alias("writes"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"))


def clone_divergence(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows where a clone and its source differ now: only in one side, or changed."""
    live = live_points(log, end_points(log)).select("database_name", "table_name")
    # What the clone went through since, a truncate or a restore, is drift too.
    pairs = (table_events(log).filter(F.col("query_type") == "CLONE").groupBy("database_name", "table_name")
             .agg(F.max_by("source_table", "seq").alias("source_table"))
             .join(live, ["database_name", "table_name"], "left_semi").withColumnRenamed("table_name", "clone_table")
             .join(live.withColumnRenamed("table_name", "source_table"), ["database_name", "source_table"], "left_semi"))
    state = table_current_state(log, changes)
    keys = ["database_name", "clone_table", "source_table", "row_id"]
    clone_rows = pairs.join(state.withColumnRenamed("table_name", "clone_table"),
                            ["database_name", "clone_table"]).select(
        *keys, F.lit(True).alias("in_clone"), *[F.col(v).alias(f"c_{v}") for v in VALUE_COLUMNS])
    source_rows = pairs.join(state.withColumnRenamed("table_name", "source_table"),
                             ["database_name", "source_table"]).select(
        *keys, F.lit(True).alias("in_source"), *[F.col(v).alias(f"s_{v}") for v in VALUE_COLUMNS])
    both = clone_rows.join(source_rows, keys, "full")
    same = F.lit(True)
    for v in VALUE_COLUMNS:
        same = same & F.col(f"c_{v}").eqNullSafe(F.col(f"s_{v}"))
    side = (F.when(F.col("in_clone").isNull(), "source_only")
            .when(F.col("in_source").isNull(), "clone_only")
            .when(~same, "changed"))
    return both.select("database_name", "clone_table", "source_table", "row_id",
                       side.alias("side")).filter(F.col("side").isNotNull())


def table_row_counts_over_time(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Row count of the written table after every counting statement that names one.

    Counted incrementally instead of rebuilding the table per statement: each
    change is assigned to its table's current start (epoch), compared with
    the previous version of the same row in that epoch (a window per row
    id), and turned into a +1 / 0 / -1 delta. Per-statement deltas then
    accumulate in seq order within the epoch, on top of the rows a clone
    starts with.
    """
    stmts = counting_statements(log).filter(F.col("table_name").isNotNull()).select(
        "query_id", "database_name", "table_name", "seq", "query_type")
    points = stmts.select(F.col("query_id").alias("point"), "database_name", "table_name",
                          F.col("seq").alias("at_seq"))
    status = table_status(log, points)
    # Each change's epoch is the latest start of its table at or before it.
    starts = (table_events(log).filter(F.col("query_type").isin(
        "CREATE_TABLE", "TRUNCATE_TABLE", "CREATE_TABLE_AS_SELECT", "CLONE"))
        .select("database_name", "table_name", F.col("seq").alias("epoch"),
                F.col("query_type").alias("start_type")))
    # Epochs as [start, next start) intervals of seq; the last one runs past the log's end.
    ends = last_seq(log)
    nxt = Window.partitionBy("database_name", "table_name").orderBy("epoch")
    epochs = (starts.join(ends, "database_name")
              .select("database_name", "table_name", "epoch",
                      F.coalesce(F.lead("epoch").over(nxt), F.col("end_seq") + 1).alias("_end")))
    epoch_of = interval_join(
        counting_changes(log, changes).select("database_name", "table_name", "seq", "row_id",
                                              "change_type"),
        epochs, ["database_name", "table_name"], "seq", "epoch", "_end").drop("_end")
    # Rows a clone epoch starts with: the source at the clone statement.
    clone_starts = starts.filter(F.col("start_type") == "CLONE")
    base_points = clone_starts.select(
        point_id("database_name", "table_name", "epoch").alias("point"),
        "database_name", "table_name", F.col("epoch").alias("at_seq"))
    base = state_at(log, changes, base_points, with_dropped=True)
    base_rows = base.select("point", "row_id", F.lit(True).alias("in_base"))
    base_counts = base.groupBy("point").agg(F.count("*").alias("base_count"))
    w = Window.partitionBy("database_name", "table_name", "epoch", "row_id").orderBy("seq")
    with_prev = epoch_of.withColumn("prev_type", F.lag("change_type").over(w)).withColumn(
        "point", point_id("database_name", "table_name", "epoch"))
    with_base = with_prev.join(base_rows, ["point", "row_id"], "left")
    existed = F.when(F.col("prev_type").isNull(), F.coalesce("in_base", F.lit(False))) \
        .otherwise(F.col("prev_type") != "DELETE")
    exists_now = F.col("change_type") != "DELETE"
    delta = exists_now.cast("int") - existed.cast("int")
    per_stmt = with_base.groupBy("database_name", "table_name", "epoch", "seq").agg(
        F.sum(delta).alias("delta"))
    # Statements of each epoch (including those writing nothing), cumulative sum of deltas.
    live = status.select(F.col("point").alias("query_id"), "database_name", "table_name",
                         F.col("at_seq").alias("seq"), "exists", "dropped",
                         F.col("start_seq").alias("epoch"))
    timeline = (live.join(per_stmt, ["database_name", "table_name", "epoch", "seq"], "left")
                .withColumn("point", point_id("database_name", "table_name", "epoch"))
                .join(base_counts, "point", "left"))
    run = Window.partitionBy("database_name", "table_name", "epoch").orderBy("seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = timeline.withColumn(
        "row_count", F.coalesce("base_count", F.lit(0))
        + F.sum(F.coalesce("delta", F.lit(0))).over(run))
    result = counted.select(
        "query_id",
        F.when(F.col("exists") & ~F.col("dropped"), F.col("row_count")).cast("bigint")
        .alias("row_count"))
    return stmts.join(result, "query_id", "left").select(
        "query_id", "database_name", "table_name", "seq", "query_type", "row_count")


# ---------------------------------------------------------------------------
# Writes through a history store

class LabHistory:
    """A statement log and its row versions kept as two append-only tables.

    A store can start from existing history (``base_log``, ``base_changes``),
    which it reads in place and never copies; it persists only what is
    recorded after that. ``record`` appends row versions first and the
    statement rows last; the state rule ignores versions whose statement is
    not logged as successful, so a stopped write is invisible and earlier
    states stay readable.
    """

    def __init__(self, spark: SparkSession, path: str, base_log: DataFrame | None = None,
                 base_changes: DataFrame | None = None):
        self.spark = spark
        self.log_table = VersionedTable(spark, f"{path}/statement_log")
        self.change_table = VersionedTable(spark, f"{path}/table_changes")
        self.base_log = base_log.select(*LOG_COLUMNS) if base_log is not None else None
        self.base_changes = (base_changes.select(*CHANGE_COLUMNS)
                             if base_changes is not None else None)
        for table, base in ((self.log_table, self.base_log),
                            (self.change_table, self.base_changes)):
            if not table.commits():
                schema = base.schema if base is not None else None
                if schema is not None:
                    table.create(schema, {"op": "create"})

    @classmethod
    def seeded(cls, spark: SparkSession, path: str, log: DataFrame, changes: DataFrame):
        """A store over existing history, which stays where it is."""
        return cls(spark, path, log, changes)

    def _read(self, table: VersionedTable, base: DataFrame | None) -> DataFrame:
        replaced = any(i.get("op") == "replace" for i in table.infos())
        own = table.read()
        if base is None or replaced:
            return own
        return base.unionByName(own)

    def log(self) -> DataFrame:
        return self._read(self.log_table, self.base_log)

    def changes(self) -> DataFrame:
        return self._read(self.change_table, self.base_changes)

    def record(self, statements: DataFrame, changes: DataFrame | None = None) -> None:
        if changes is not None:
            self.change_table.append(changes.select(*CHANGE_COLUMNS), {"op": "changes"})
        self.log_table.append(statements.select(*LOG_COLUMNS), {"op": "statements"})

    def expired_before(self) -> dict[str, int]:
        """Per database, the seq before which history has been compacted away."""
        out: dict[str, int] = {}
        for info in self.log_table.infos():
            out.update(info.get("expired", {}))
        return out

    def state(self, points: DataFrame) -> DataFrame:
        """Rows of each point (see ``state_at``); raises for points before an expiry cutoff."""
        cutoffs = self.expired_before()
        if cutoffs:
            bounds = self.spark.createDataFrame(list(cutoffs.items()),
                                                "database_name string, expired_at bigint")
            early = (points.join(bounds, "database_name")
                     .filter(F.col("at_seq") < F.col("expired_at")).limit(1).collect())
            if early:
                raise ValueError(f"history of {early[0].database_name} before seq "
                                 f"{early[0].expired_at} has expired")
        return state_at(self.log(), self.changes(), points)

    def replace(self, log: DataFrame, changes: DataFrame, info: dict) -> None:
        """Replace the whole history, base included (changes first, log last)."""
        info = dict(info, op="replace")
        self.change_table.overwrite(changes.select(*CHANGE_COLUMNS), info)
        self.log_table.overwrite(log.select(*LOG_COLUMNS), info)


def _new_statements(targets: DataFrame, query_type: str, text: Column, table: str,
                    source: str | None = None) -> DataFrame:
    """One successful statement row per database in ``targets`` (database_name, seq)."""
    now = F.localtimestamp()
    return targets.select(
        F.expr("uuid()").alias("query_id"), F.col("seq").cast("bigint").alias("seq"),
        F.lit(None).cast("bigint").alias("session_id"), "database_name",
        F.lit("tessera").alias("user_name"), now.alias("start_time"), now.alias("end_time"),
        F.lit(query_type).alias("query_type"), text.alias("query_text"),
        F.lit(table).alias("table_name"), F.lit(source).cast("string").alias("source_table"),
        F.lit("SUCCESS").alias("execution_status"),
        F.lit(None).cast("bigint").alias("rows_affected"))


def _next_seq(log: DataFrame) -> DataFrame:
    return last_seq(log).select("database_name", (F.col("end_seq") + 1).alias("seq"))


def _live_company_tables(log: DataFrame, table: str = COMPANY_TABLE) -> DataFrame:
    """Databases whose ``table`` exists and is not dropped at the end of the log."""
    points = last_seq(log).select(point_id("database_name").alias("point"), "database_name",
                                  F.lit(table).alias("table_name"),
                                  F.col("end_seq").alias("at_seq"))
    return live_points(log, points)


def update_column(log: DataFrame, changes: DataFrame, column: str = "company_name",
                  value: str = "oops", table: str = COMPANY_TABLE) -> DataFrame:
    """New row versions setting ``column`` to ``value`` in every row of ``table``."""
    points = _live_company_tables(log, table)
    state = state_at(log, changes, points)
    return state.select("database_name", "row_id",
                        *[F.lit(value).alias(c) if c == column else F.col(c)
                          for c in VALUE_COLUMNS])


def apply_update_column(store: LabHistory, column: str = "company_name",
                        value: str = "oops", table: str = COMPANY_TABLE) -> DataFrame:
    """Append the update as row versions plus one logged UPDATE per database."""
    log, changes = store.log(), store.changes()
    versions = update_column(log, changes, column, value, table)
    seqs = _next_seq(log).join(_live_company_tables(log, table).select("database_name"),
                               "database_name")
    stmt = _new_statements(seqs, "UPDATE",
                           F.lit(f"UPDATE {table} SET {column} = '{value}';"), table)
    new_changes = versions.join(seqs, "database_name").select(
        "seq", "database_name", F.lit(table).alias("table_name"), "row_id",
        F.lit("UPDATE").alias("change_type"), *VALUE_COLUMNS)
    store.record(stmt, new_changes)
    return versions


def bad_updates(log: DataFrame) -> DataFrame:
    """Per database, the last successful ``UPDATE``-text statement on the company table."""
    u = (counting_updates(log)
         .filter((F.col("table_name") == COMPANY_TABLE) & F.col("query_text").startswith("UPDATE"))
         .groupBy("database_name").agg(F.max("seq").alias("u_seq"), F.max_by("query_id", "seq").alias("undone")))
    return u.join(_live_company_tables(log).select("database_name"), "database_name")


def bad_update_restore(log: DataFrame, changes: DataFrame) -> DataFrame:
    """The company table's rows just before its last bad update, per database."""
    points = bad_updates(log).select(
        point_id("database_name").alias("point"), "database_name",
        F.lit(COMPANY_TABLE).alias("table_name"), (F.col("u_seq") - 1).alias("at_seq"))
    return state_at(log, changes, points).select("database_name", *VALUE_COLUMNS)


def apply_bad_update_restore(store: LabHistory) -> DataFrame:
    """Replace each company table by its state before the bad update in one logged statement.

    The restored rows get new row ids (above every id used so far in the
    database), as a create-as-select would stamp them.
    """
    log, changes = store.log(), store.changes()
    restored = bad_update_restore(log, changes)
    seqs = _next_seq(log).join(bad_updates(log).select("database_name", "undone"), "database_name")
    max_ids = changes.groupBy("database_name").agg(F.max("row_id").alias("max_id"))
    new_changes = (restored.join(seqs, "database_name").join(max_ids, "database_name", "left")
                   .select("seq", "database_name", F.lit(COMPANY_TABLE).alias("table_name"),
                           (F.coalesce("max_id", F.lit(0)) + 1 + F.monotonically_increasing_id())
                           .alias("row_id"),
                           F.lit("INSERT").alias("change_type"), *VALUE_COLUMNS))
    stmt = _new_statements(seqs, "CREATE_TABLE_AS_SELECT",
                           F.concat(F.lit(f"CREATE OR REPLACE TABLE {COMPANY_TABLE} AS SELECT * FROM "
                                          f"{COMPANY_TABLE} BEFORE (STATEMENT => '"), F.col("undone"), F.lit("');")),
                           COMPANY_TABLE, COMPANY_TABLE)
    store.record(stmt, new_changes)
    return restored


def update_undo_keep_later(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Every live table after its last update is undone, keeping what was written since.

    A value goes back to what it was before the update if the update changed it and nothing has changed it since.
    Rows added or deleted later stay so. Tables without an update, or created, emptied or restored after it, give no
    rows. ``reverted`` tells whether any value of the row went back.
    """
    table = ["database_name", "table_name"]
    started = table_events(log).filter(F.col("query_type").isin(START_TYPES)).groupBy(*table).agg(F.max("seq").alias("started"))
    updated = counting_updates(log).groupBy(*table).agg(F.max("seq").alias("updated"))
    targets = live_points(log, end_points(log)).join(started, table).join(updated, table).filter("updated > started")
    moments = F.inline(F.array(*[F.struct(F.lit(name).alias("moment"), at.alias("at_seq")) for name, at in (
        ("before", F.col("updated") - 1), ("after", F.col("updated")), ("now", F.col("at_seq")))]))
    points = targets.select(*table, moments).withColumn("point", point_id("moment", *table))
    rows = state_at(log, changes, points)
    rows = rows.groupBy(*table, "row_id").agg(*[
        F.max(F.when(F.col("point").startswith(name), F.struct(*VALUE_COLUMNS))).alias(name) for name in ("before", "after", "now")])
    back = {c: (F.col("before").isNotNull() & F.col("after").isNotNull() & ~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}"))
                & F.col(f"now.{c}").eqNullSafe(F.col(f"after.{c}"))) for c in VALUE_COLUMNS}
    return rows.filter(F.col("now").isNotNull()).select(
        *table, "row_id", *[F.when(went, F.col(f"before.{c}")).otherwise(F.col(f"now.{c}")).alias(c) for c, went in back.items()],
        F.greatest(*back.values()).alias("reverted"))


def apply_update_undo(store: LabHistory) -> DataFrame:
    """Undo the last update of every table in one logged statement each; the state before the undo stays readable."""
    log = store.log()
    rows = materialize(update_undo_keep_later(log, store.changes()))
    place = F.row_number().over(Window.partitionBy("database_name").orderBy("table_name"))
    seqs = materialize(rows.select("database_name", "table_name").distinct().join(_next_seq(log), "database_name")
                       .withColumn("seq", F.col("seq") + place - 1))
    written = rows.filter("reverted").join(seqs, ["database_name", "table_name"]).withColumn("change_type", F.lit("UPDATE"))
    store.record(_table_statements(seqs, "UPDATE", "UNDO LAST UPDATE OF "), written)
    return rows


def company_clone(log: DataFrame, changes: DataFrame) -> DataFrame:
    """The company table's current rows, which a clone made now starts with (same row ids)."""
    points = _live_company_tables(log)
    return state_at(log, changes, points).select("database_name", *STATE_COLUMNS)


def apply_company_clone(store: LabHistory) -> DataFrame:
    """Log one CLONE per database (no row data written) and read the clones back."""
    log = store.log()
    seqs = _next_seq(log).join(_live_company_tables(log).select("database_name"), "database_name")
    stmt = _new_statements(seqs, "CLONE",
                           F.lit(f"CREATE TABLE {CLONE_TABLE} CLONE {COMPANY_TABLE};"),
                           CLONE_TABLE, COMPANY_TABLE)
    store.record(stmt)
    # A dropped name stays dropped until an UNDROP, so its new clone needs one to be readable.
    dropped = dropped_tables(log).filter(F.col("table_name") == CLONE_TABLE).select("database_name")
    hidden = seqs.join(dropped, "database_name").withColumn("seq", F.col("seq") + 1)
    if not hidden.isEmpty():
        store.record(_new_statements(hidden, "UNDROP", F.lit(f"UNDROP TABLE {CLONE_TABLE};"), CLONE_TABLE))
    log = store.log()
    points = last_seq(log).select(point_id("database_name").alias("point"), "database_name",
                                  F.lit(CLONE_TABLE).alias("table_name"),
                                  F.col("end_seq").alias("at_seq"))
    return state_at(log, store.changes(), points).select("database_name", *STATE_COLUMNS)


def dropped_tables(log: DataFrame) -> DataFrame:
    """Tables whose last counting DROP has no later counting UNDROP: (database, table, drop seq)."""
    ev = table_events(log).filter(F.col("query_type").isin("DROP", "UNDROP"))
    last = ev.groupBy("database_name", "table_name").agg(
        F.max(F.struct("seq", "query_type")).alias("l"))
    return last.filter(F.col("l.query_type") == "DROP").select(
        "database_name", "table_name", F.col("l.seq").alias("drop_seq"))


def table_undrop(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows every table dropped at the end of the log had when it was dropped."""
    points = dropped_tables(log).select(
        point_id("database_name", "table_name").alias("point"), "database_name", "table_name",
        (F.col("drop_seq") - 1).alias("at_seq"))
    return state_at(log, changes, points, with_dropped=True).select(
        "database_name", "table_name", *STATE_COLUMNS)


def apply_table_undrop(store: LabHistory) -> DataFrame:
    """Bring every dropped table back with the rows it had when it was dropped.

    One UNDROP is logged per table; the rows come back without being rewritten. Only where the name was created
    again after the drop are the earlier rows written anew, as the newer table's rows would be read otherwise.
    """
    log, changes = store.log(), store.changes()
    dropped = dropped_tables(log)
    place = F.row_number().over(Window.partitionBy("database_name").orderBy("table_name"))
    seqs = materialize(_next_seq(log).join(dropped, "database_name").withColumn("seq", F.col("seq") + 2 * place - 1))
    rows = materialize(table_undrop(log, changes))
    again = (table_events(log).filter(F.col("query_type").isin(START_TYPES)).join(dropped, ["database_name", "table_name"])
             .filter(F.col("seq") > F.col("drop_seq")).select("database_name", "table_name").distinct())
    anew = seqs.join(again, ["database_name", "table_name"], "left_semi").withColumn("seq", F.col("seq") - 1)
    renewed = rows.join(anew.select("database_name", "table_name", "seq"), ["database_name", "table_name"])
    store.record(
        _table_statements(anew, "CREATE_TABLE_AS_SELECT", "RESTORE TABLE ").unionByName(_table_statements(seqs, "UNDROP", "UNDROP TABLE ")),
        renewed.withColumn("change_type", F.lit("INSERT")))
    return rows


def _table_statements(targets: DataFrame, query_type: str, text: str) -> DataFrame:
    """One successful statement row per table in ``targets`` (database_name, table_name, seq)."""
    now = F.localtimestamp()
    return targets.select(
        F.expr("uuid()").alias("query_id"), F.col("seq").cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("session_id"),
        "database_name", F.lit("tessera").alias("user_name"), now.alias("start_time"), now.alias("end_time"),
        F.lit(query_type).alias("query_type"), F.concat(F.lit(text), F.col("table_name"), F.lit(";")).alias("query_text"),
        "table_name", F.lit(None).cast("string").alias("source_table"), F.lit("SUCCESS").alias("execution_status"),
        F.lit(None).cast("bigint").alias("rows_affected"))


def apply_drop(store: LabHistory, table: str = COMPANY_TABLE) -> DataFrame:
    """Log a DROP of ``table`` in every database where it exists; its rows stay in history.

    Returns the dropped tables with the number of rows that an undrop brings back. Where the table is missing or
    already dropped nothing happens.
    """
    log = store.log()
    points = materialize(_live_company_tables(log, table))
    counts = state_at(log, store.changes(), points).groupBy("database_name").agg(F.count("*").alias("n"))
    dropped = materialize(points.join(counts, "database_name", "left").select(
        "database_name", "table_name", F.coalesce("n", F.lit(0)).alias("recoverable_rows")))
    seqs = _next_seq(log).join(points.select("database_name"), "database_name")
    store.record(_new_statements(seqs, "DROP", F.lit(f"DROP TABLE {table};"), table))
    return dropped


def update_restore_audit(log: DataFrame, changes: DataFrame, table: str = COMPANY_TABLE) -> DataFrame:
    """Per database, whether ``table`` has the rows again that it had before its last update.

    Rows are compared by their values, each as often as it occurs; row ids don't count, as a restore gives new
    ones. ``rows_lost`` counts the earlier rows that have no current row of their own.
    """
    last = (counting_updates(log).filter(F.col("table_name") == table).groupBy("database_name")
            .agg(F.max(F.struct("seq", "query_id")).alias("u")).select("database_name", "u.*"))
    before = last.select(point_id(F.lit("before"), "database_name").alias("point"), "database_name",
                         F.lit(table).alias("table_name"), (F.col("seq") - 1).alias("at_seq"))
    now = last.select("database_name").join(last_seq(log), "database_name").select(
        point_id(F.lit("now"), "database_name").alias("point"), "database_name", F.lit(table).alias("table_name"),
        F.col("end_seq").alias("at_seq"))
    rows = state_at(log, changes, before.unionByName(now))
    is_now = F.col("point").startswith("now")
    kinds = rows.groupBy("database_name", *VALUE_COLUMNS).agg(
        F.count_if(~is_now).alias("before"), F.count_if(is_now).alias("now"))
    sums = kinds.groupBy("database_name").agg(
        F.sum("before").alias("rows_before"), F.sum("now").alias("rows_now"),
        F.sum(F.greatest(F.col("before") - F.col("now"), F.lit(0))).alias("rows_lost"))
    out = last.join(sums, "database_name", "left").select(
        "database_name", "query_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_now", "rows_lost")])
    return out.withColumn("restored", (F.col("rows_lost") == 0) & (F.col("rows_before") == F.col("rows_now")))


def apply_history_expire(store: LabHistory, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Compact history at ``cutoff``; reads of earlier states fail afterwards.

    Every table live at the cutoff restarts there from its BASE rows (a clone
    keeps its rows, so it no longer needs its source's older history); a
    table dropped at the cutoff restarts from the rows it had when dropped,
    followed by a DROP, so it can still be undropped. Statements and changes
    after the cutoff are kept. Returns the compacted history of the live
    tables and the later changes.
    """
    log, changes = store.log(), store.changes()
    b = seq_as_of(log, cutoff)
    compacted = history_expire(log, changes, cutoff)
    status = table_status(log, tables_at(log, b)).filter(F.col("exists"))
    drops = (table_events(log).filter(F.col("query_type") == "DROP").join(b, "database_name")
             .filter(F.col("seq") <= F.col("at_seq"))
             .groupBy("database_name", "table_name").agg(F.max("seq").alias("drop_seq")))
    dropped = (status.filter("dropped").select("database_name", "table_name", "at_seq")
               .join(drops, ["database_name", "table_name"]))
    # One statement earlier than the drop that hides them.
    kept_dropped = state_at(log, changes, dropped.select(
        point_id("database_name", "table_name").alias("point"), "database_name", "table_name",
        (F.col("drop_seq") - 1).alias("at_seq")), with_dropped=True).join(b, "database_name").select(
        (F.col("at_seq") - 1).alias("seq"), "database_name", "table_name", "row_id",
        F.lit("BASE").alias("change_type"), *VALUE_COLUMNS)

    def synthetic(tables: DataFrame, query_type: str, text: str) -> DataFrame:
        return tables.select(
            F.expr("uuid()").alias("query_id"), F.col("at_seq").alias("seq"),
            F.lit(None).cast("bigint").alias("session_id"), "database_name",
            F.lit("tessera").alias("user_name"), wall_clock(cutoff).alias("start_time"),
            wall_clock(cutoff).alias("end_time"), F.lit(query_type).alias("query_type"),
            F.concat(F.lit(text), F.col("table_name")).alias("query_text"), "table_name",
            F.lit(None).cast("string").alias("source_table"),
            F.lit("SUCCESS").alias("execution_status"),
            F.lit(None).cast("bigint").alias("rows_affected"))

    starts = synthetic(status.select("database_name", "table_name", (
        F.col("at_seq") - F.col("dropped").cast("int")).alias("at_seq")), "CREATE_TABLE", "BASE ")
    redrops = synthetic(dropped, "DROP", "DROP TABLE ")
    kept_log = (log.join(b, "database_name", "left")
                .filter(F.col("at_seq").isNull() | (F.col("seq") > F.col("at_seq")))
                .select(*LOG_COLUMNS))
    untouched = changes.join(b, "database_name", "left_anti").select(*CHANGE_COLUMNS)
    cut = {r.database_name: r.at_seq for r in b.collect()}
    store.replace(kept_log.unionByName(starts).unionByName(redrops),
                  compacted.unionByName(kept_dropped).unionByName(untouched),
                  {"op": "expire", "expired": cut})
    return compacted


def history_expire(log: DataFrame, changes: DataFrame,
                   cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """History compacted at ``cutoff``: one BASE version per live row, later changes kept."""
    b = seq_as_of(log, cutoff)
    base = state_at(log, changes, tables_at(log, b)).join(b, "database_name").select(
        F.col("at_seq").alias("seq"), "database_name", "table_name", "row_id",
        F.lit("BASE").alias("change_type"), *VALUE_COLUMNS)
    later = (counting_changes(log, changes).join(b, "database_name")
             .filter(F.col("seq") > F.col("at_seq")).select(*CHANGE_COLUMNS))
    return base.unionByName(later)


# ---------------------------------------------------------------------------
# Jobs over the raw tables under ``root``

def _history(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "statement_log"), read_table(spark, root, "table_changes")


def _store(spark: SparkSession, root: str, purpose: str) -> LabHistory:
    log, changes = _history(spark, root)
    return LabHistory.seeded(spark, fresh_dir(spark, purpose), log, changes)


def table_current_state_job(spark: SparkSession, root: str) -> DataFrame:
    return table_current_state(*_history(spark, root))


def table_before_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return table_before_statement(*_history(spark, root))


def table_as_of_time_job(spark: SparkSession, root: str) -> DataFrame:
    return table_as_of_time(*_history(spark, root))


def session_recent_statements_job(spark: SparkSession, root: str) -> DataFrame:
    return session_recent_statements(read_table(spark, root, "statement_log"))


def last_update_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return last_update_statement(read_table(spark, root, "statement_log"))


def failed_statement_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return failed_statement_orphans(*_history(spark, root))


def user_session_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return user_session_activity(read_table(spark, root, "statement_log"))


def clone_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    return clone_divergence(*_history(spark, root))


def table_row_counts_over_time_job(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts_over_time(*_history(spark, root))


def history_expire_job(spark: SparkSession, root: str) -> DataFrame:
    """Compact a copy of the lab history at the default cutoff; returns the compacted rows."""
    return apply_history_expire(_store(spark, root, "lab-expire"))


def update_column_job(spark: SparkSession, root: str) -> DataFrame:
    return apply_update_column(_store(spark, root, "lab-update"))


def bad_update_restore_job(spark: SparkSession, root: str) -> DataFrame:
    return apply_bad_update_restore(_store(spark, root, "lab-restore"))


def company_clone_job(spark: SparkSession, root: str) -> DataFrame:
    return apply_company_clone(_store(spark, root, "lab-clone"))


def table_drop_job(spark: SparkSession, root: str) -> DataFrame:
    """Drop the company table of every database, keeping its rows for an undrop."""
    return apply_drop(_store(spark, root, "lab-drop"))


def update_undo_keep_later_job(spark: SparkSession, root: str) -> DataFrame:
    return apply_update_undo(_store(spark, root, "lab-undo"))


def update_restore_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return update_restore_audit(*_history(spark, root))


def table_undrop_job(spark: SparkSession, root: str) -> DataFrame:
    return apply_table_undrop(_store(spark, root, "lab-undrop"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the statement-log summaries.

SESSION_RECENT_STATEMENTS_SQL = """
SELECT session_id, CAST(recency AS INTEGER) AS recency, query_id, start_time, query_text FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY start_time DESC, seq DESC)
              AS recency
  FROM statement_log)
WHERE recency <= 5
"""

LAST_UPDATE_STATEMENT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY start_time DESC, seq DESC)
              AS recency
  FROM statement_log)
SELECT session_id, arg_max(query_id, (start_time, seq)) AS query_id, max(start_time) AS start_time
FROM r WHERE recency <= 5 AND starts_with(query_text, 'UPDATE')
GROUP BY session_id
"""

FAILED_STATEMENT_ORPHANS_SQL = """
SELECT c.seq, c.database_name, c.table_name, c.row_id, c.change_type,
       (SELECT max(l.execution_status) FROM statement_log l
        WHERE l.database_name = c.database_name AND l.seq = c.seq) AS status
FROM table_changes c
WHERE NOT EXISTS (SELECT 1 FROM statement_log l WHERE l.database_name = c.database_name
                  AND l.seq = c.seq AND l.execution_status = 'SUCCESS')
"""

USER_SESSION_ACTIVITY_SQL = """
SELECT user_name, count(DISTINCT session_id) AS sessions, count(*) AS statements,
       count(*) FILTER (WHERE execution_status <> 'SUCCESS') AS failed,
       count(table_name) AS writes, min(start_time) AS first_start, max(end_time) AS last_end
FROM statement_log GROUP BY user_name
"""
