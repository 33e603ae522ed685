"""Join rows to the interval that contains their position, without pairing every interval.

An equi-join on a key followed by a range filter compares each row with
every interval of its key. Here intervals are also cut into fixed-width
buckets of the position axis, and rows meet intervals by an equi-join on
(key, bucket), so each row meets only the one or two intervals overlapping
its bucket. An interval spanning many buckets is repeated once per bucket;
with non-overlapping intervals, that repetition is bounded by the length of
the axis divided by the bucket width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MAX_BUCKETS = 65_536


def interval_join(rows: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str,
                  lo: str, hi: str, width: int | None = None) -> DataFrame:
    """Rows joined to intervals with equal ``keys`` and ``lo <= at < hi`` (inner join).

    ``hi`` must be set (use the end of the axis plus one for open intervals);
    ``at``, ``lo`` and ``hi`` are integers. Without a ``width``, the bucket
    width is chosen so the intervals' whole span makes at most ``MAX_BUCKETS``
    buckets, whatever the magnitude of the positions (one small aggregate).
    """
    keys = list(keys)
    if width is None:
        span = intervals.agg(F.min(lo).alias("a"), F.max(hi).alias("b")).first()
        if span.a is None:
            width = 1
        else:
            width = max(1, -(-(span.b - span.a) // MAX_BUCKETS))
    spread = intervals.withColumn("_b", F.explode(F.sequence(
        F.floor(F.col(lo) / width), F.floor((F.col(hi) - 1) / width))))
    tagged = rows.withColumn("_b", F.floor(F.col(at) / width))
    joined = tagged.join(spread, [*keys, "_b"])
    return joined.filter((F.col(at) >= F.col(lo)) & (F.col(at) < F.col(hi))).drop("_b")
