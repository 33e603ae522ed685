"""Row-framed windows that stay parallel when one group holds most rows.

``lag(v, 1)`` or an aggregate over ``ROWS BETWEEN k PRECEDING AND CURRENT ROW`` needs each group's rows
in order on one task, so a ticker with a third of the feed would be sorted by a single task. Here
every group is cut into chunks that follow the order, such as calendar years or pieces of equal row counts. Each chunk gets
copies of the ``k`` rows before it, the ordinary window runs per chunk, and the copies are dropped.

The rows before a chunk are among the last ``k`` rows of the chunks before it. Those are few, and
numbering them per group finds each chunk's copies by an equi-join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tessera.operators.parallel import materialize


PIECE = "_piece"


def in_pieces(df: DataFrame, part: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` cut into pieces of about equal row counts that follow ``part`` and ``order``, numbered in ``PIECE``.

    Spark samples the rows to place the borders, so a group with a third of all rows covers a third of the
    pieces, whatever its dates are. The rows are written once, because borders differ from run to run.
    """
    ranged = df.repartitionByRange(*part, *order)
    return materialize(ranged.withColumn(PIECE, F.spark_partition_id()))


def with_window_values(df: DataFrame, part: Sequence[str], order: Sequence[str], k: int, chunk: Column,
                       values: Mapping[str, Callable[[WindowSpec], Column]]) -> DataFrame:
    """``df`` plus one column per entry of ``values``, a function of the window it is taken over.

    The window holds ``part`` in ascending ``order`` (NULLs first), and a value may look at most ``k`` rows
    back. ``chunk`` must not decrease along the order. Rows of ``part`` that are NULL form groups too.
    """
    part, columns = list(part), df.columns
    rows = df.withColumn("_chunk", chunk)
    newest_first = Window.partitionBy(*part, "_chunk").orderBy(*[F.desc_nulls_last(c) for c in order])
    ends = rows.withColumn("_back", F.row_number().over(newest_first)).filter(F.col("_back") <= k)
    ends = ends.withColumn("_n", F.row_number().over(
        Window.partitionBy(*part).orderBy("_chunk", F.desc("_back"))))
    wanted = (ends.groupBy(*part, "_chunk").agg(F.min("_n").alias("_first"))
              .select(*[F.col(c).alias(f"_to_{c}") for c in part], F.col("_chunk").alias("_to"),
                      F.explode(F.sequence(F.col("_first") - k, F.col("_first") - 1)).alias("_before"))
              .filter("_before > 0"))
    same = F.col("_n") == F.col("_before")
    for c in part:
        same = same & F.col(c).eqNullSafe(F.col(f"_to_{c}"))
    copies = ends.join(wanted, same).select(*columns, F.col("_to").alias("_chunk"), F.lit(True).alias("_copy"))
    window = Window.partitionBy(*part, "_chunk").orderBy(*order)
    return (rows.withColumn("_copy", F.lit(False)).unionByName(copies)
            .select("*", *[value(window).alias(name) for name, value in values.items()])
            .filter(~F.col("_copy")).drop("_chunk", "_copy"))
