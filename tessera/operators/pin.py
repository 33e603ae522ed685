"""Evaluate a costly row expression once, however often later steps refer to it.

Catalyst pushes filters below projections by substituting an aliased
expression into every predicate that uses it, so a JSON parse referenced by
four filters and three output columns would run seven times per row.
Evaluating the expression inside a one-element generator pins it: the
generator's output columns are plain attributes, and predicates on them
stay above the generator. Rows are not duplicated or reordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fields(df: DataFrame, fields: Column, keep: Sequence[str] | None = None) -> DataFrame:
    """``df``'s ``keep`` columns (default: all) plus the fields of struct ``fields``, computed once.

    A NULL struct gives NULL fields; the row is kept.
    """
    keep = list(df.columns if keep is None else keep)
    return df.select(*keep, F.inline_outer(F.array(fields)))


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` to ``df``, each evaluated once per row."""
    return with_fields(df, F.struct(*[c.alias(n) for n, c in columns.items()]))
