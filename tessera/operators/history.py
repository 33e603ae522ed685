"""Table history as data: rebuild a table's rows at any statement of the log.

A warehouse that keeps table history (for time travel, clones, undrop and
restores) can be described by two tables:

* ``statement_log`` -- one row per statement: ``seq`` (commit order within a
  database), ``database_name``, ``query_type``, ``table_name`` (the target),
  ``source_table`` (for a clone), ``execution_status`` and timing;
* ``table_changes`` -- the row versions statements wrote: ``seq``,
  ``database_name``, ``table_name``, ``row_id`` (stamped at insert),
  ``change_type`` (INSERT, UPDATE, DELETE) and the row's values.

State rule. Only successful statements count, and changes of statements
that did not succeed are ignored. Table T's state after statement s starts
at T's latest create, truncate or create-as-select at or before s (empty)
or its latest clone (the source's state at the clone, same row ids); then
T's changes from that start to s apply in seq order: INSERT or UPDATE sets
the row, DELETE removes it. T is dropped after a DROP until an UNDROP.

Reconstruction is a batch job over any number of "points" (database, table,
statement) at once:

1. each point is resolved into segments -- (table, first seq, last seq)
   ranges whose changes make it up, following clones to their source;
2. changes are matched to segments by an equi-join on the table with a
   range condition. Segments come from the statement log, so they number
   at most the points times the clone depth; adaptive execution measures
   them at run time and broadcasts them while they are under its broadcast
   threshold, so the changes do not shuffle for this step, and otherwise
   keeps a shuffled join on the table key;
3. the newest version per (point, row_id) is kept by a partially
   aggregated ``max(struct(seq, ...))``, which spreads by row id, so a
   table holding most rows does not concentrate on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
START_TYPES = ["CREATE_TABLE", "TRUNCATE_TABLE", "CREATE_TABLE_AS_SELECT", "CLONE"]
DROP_TYPES = ["DROP", "UNDROP"]
VALUE_COLUMNS = ["company_id", "company_name", "primary_ticker", "security_status"]
STATE_COLUMNS = ["row_id", *VALUE_COLUMNS]


def counting_statements(log: DataFrame) -> DataFrame:
    """Statements that took effect."""
    return log.filter(F.col("execution_status") == SUCCESS)


def counting_changes(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Row versions written by statements that took effect."""
    ok = counting_statements(log).select("database_name", "seq")
    return changes.join(ok, ["database_name", "seq"], "left_semi")


def table_events(log: DataFrame) -> DataFrame:
    """Counting statements that start, drop or undrop a table."""
    return (counting_statements(log)
            .filter(F.col("table_name").isNotNull()
                    & F.col("query_type").isin(*START_TYPES, *DROP_TYPES))
            .select("database_name", "table_name", "seq", "query_type", "source_table"))


def last_seq(log: DataFrame) -> DataFrame:
    """The last logged statement of each database: (database_name, end_seq)."""
    return log.groupBy("database_name").agg(F.max("seq").alias("end_seq"))


def known_tables(log: DataFrame) -> DataFrame:
    """Every (database_name, table_name) some counting statement starts."""
    return (table_events(log).filter(F.col("query_type").isin(*START_TYPES))
            .select("database_name", "table_name").distinct())


def table_status(log: DataFrame, points: DataFrame) -> DataFrame:
    """Where each point's table stands: exists, dropped, and the start it builds on.

    ``points`` has columns ``point, database_name, table_name, at_seq``.
    Returns them with ``exists``, ``dropped``, ``start_seq``, ``start_type``
    and ``source_table``. Points and the table's events are merged in seq
    order and the last event and last start are carried forward: a window
    over statements (not rows), linear in the log's length.
    """
    # At one seq, a start sorts before a drop or undrop, and both before a point.
    ev = table_events(log).select(
        "database_name", "table_name", F.col("seq").alias("_s"),
        F.when(F.col("query_type").isin(*START_TYPES), 0).otherwise(1).alias("_k"),
        "query_type", "source_table", F.lit(None).cast("string").alias("point"),
        F.lit(None).cast("bigint").alias("at_seq"))
    pts = points.select(
        "database_name", "table_name", F.col("at_seq").alias("_s"), F.lit(2).alias("_k"),
        F.lit(None).cast("string").alias("query_type"),
        F.lit(None).cast("string").alias("source_table"), "point", "at_seq")
    w = (Window.partitionBy("database_name", "table_name").orderBy("_s", "_k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_start = F.col("query_type").isin(*START_TYPES)
    carried = ev.unionByName(pts).select(
        "*",
        # Only an UNDROP ends a drop, even if the name is created again.
        F.last(F.when(F.col("query_type").isin(*DROP_TYPES), F.col("query_type")),
               ignorenulls=True).over(w).alias("_last"),
        F.last(F.when(is_start, F.struct(F.col("_s").alias("seq"), "query_type", "source_table")),
               ignorenulls=True).over(w).alias("start"))
    return carried.filter(F.col("_k") == 2).select(
        "point", "database_name", "table_name", "at_seq",
        F.col("start").isNotNull().alias("exists"),
        F.coalesce(F.col("_last") == "DROP", F.lit(False)).alias("dropped"),
        F.col("start.seq").alias("start_seq"),
        F.col("start.query_type").alias("start_type"),
        F.col("start.source_table").alias("source_table"))


def live_points(log: DataFrame, points: DataFrame) -> DataFrame:
    """The points whose table exists and is not dropped."""
    st = table_status(log, points)
    return st.filter(F.col("exists") & ~F.col("dropped")).select(
        "point", "database_name", "table_name", "at_seq")


def resolve_segments(log: DataFrame, points: DataFrame, with_dropped: bool = False) -> DataFrame:
    """Segments (point, database_name, seg_table, lo, hi) whose changes build each live point."""
    spark = points.sparkSession
    status = table_status(log, points).filter(F.col("exists") & (F.lit(with_dropped) | ~F.col("dropped")))
    segments = []
    while True:  # a clone's source state is older, so this ends
        segments.append(status.select(
            "point", "database_name", F.col("table_name").alias("seg_table"),
            F.col("start_seq").alias("lo"), F.col("at_seq").alias("hi")))
        clones = status.filter(F.col("start_type") == "CLONE").select(
            "point", "database_name", F.col("source_table").alias("table_name"),
            F.col("start_seq").alias("at_seq"))
        if clones.isEmpty():
            break
        # The clone's base is its source as it stood at the clone statement.
        status = table_status(log, clones).filter(F.col("exists"))
    out = segments[0]
    for s in segments[1:]:
        out = out.unionByName(s)
    return out if segments else spark.createDataFrame(
        [], "point string, database_name string, seg_table string, lo bigint, hi bigint")


def state_at(log: DataFrame, changes: DataFrame, points: DataFrame,
             with_dropped: bool = False) -> DataFrame:
    """Rows of each live point's table: ``point, database_name, table_name, row_id, values``.

    Points whose table does not exist give no rows. Nor do those whose table is dropped, unless
    ``with_dropped`` asks for the rows an UNDROP would bring back.
    """
    segs = resolve_segments(log, points, with_dropped).alias("s")
    ch = counting_changes(log, changes).alias("c")
    joined = ch.join(segs, (F.col("c.database_name") == F.col("s.database_name"))
                     & (F.col("c.table_name") == F.col("s.seg_table"))
                     & (F.col("c.seq") >= F.col("s.lo")) & (F.col("c.seq") <= F.col("s.hi")))
    newest = joined.groupBy(F.col("s.point").alias("point"), F.col("c.row_id").alias("row_id")).agg(
        F.max(F.struct(F.col("c.seq").alias("seq"), F.col("c.change_type").alias("change_type"),
                       *[F.col(f"c.{v}").alias(v) for v in VALUE_COLUMNS])).alias("v"))
    rows = newest.filter(F.col("v.change_type") != "DELETE").select(
        "point", "row_id", *[F.col(f"v.{v}").alias(v) for v in VALUE_COLUMNS])
    return rows.join(points.select("point", "database_name", "table_name"), "point").select(
        "point", "database_name", "table_name", *STATE_COLUMNS)


def point_id(*cols: Column | str) -> Column:
    """A string identifier for a point built from its defining columns."""
    return F.concat_ws("\u001f", *[F.col(c).cast("string") if isinstance(c, str)
                                   else c.cast("string") for c in cols])


def end_points(log: DataFrame) -> DataFrame:
    """One point per known table at its database's last statement."""
    return (known_tables(log).join(last_seq(log), "database_name")
            .select(point_id("database_name", "table_name").alias("point"),
                    "database_name", "table_name", F.col("end_seq").alias("at_seq")))
