"""JSON helpers for document tables that hold one JSON object per row as text.

Typed extraction uses ``from_json`` with an all-string schema: each document
is tokenised once, only the named keys are materialised, scalars keep their
JSON text (so a number can still be checked for being integral) and
nested values come back as JSON text. Keys match case-sensitively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
WHOLE_SHAPE = r"^-?\d+(\.0+)?$"
EXPONENT_SHAPE = r"^-?\d+(\.\d+)?[eE][+-]?\d+$"
DIGITS_SHAPE = r"^\d+$"
DECIMAL_SHAPE = r"^-?\d+(\.\d+)?$"


def string_fields(text: Column, keys: Sequence[str]) -> Column:
    """Struct of the given top-level keys, each as text (NULL if absent or JSON null)."""
    schema = StructType([StructField(k, StringType()) for k in keys])
    return F.from_json(text, schema, {"mode": "PERMISSIVE"})


def as_integer(text: Column) -> Column:
    """Integer value of number text, also when written like ``4.0`` or ``4e2``; NULL unless it is a whole number."""
    number = F.when(text.rlike(EXPONENT_SHAPE), text.try_cast("decimal(38,18)"))
    return (F.when(text.rlike(WHOLE_SHAPE), F.substring_index(text, ".", 1).try_cast("bigint"))
            .when(number == F.floor(number), number.try_cast("bigint")))


def as_date(text: Column) -> Column:
    """Date from ``YYYY-MM-DD`` text; NULL for any other shape or an invalid day."""
    return F.when(text.rlike(DATE_SHAPE), text.try_cast("date"))


def as_timestamp(text: Column) -> Column:
    """Timestamp without zone from ``YYYY-MM-DD[ T]HH:MM:SS[.fff]`` text."""
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def auto_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Date from text: ISO ``YYYY-MM-DD`` first, then each of ``formats`` in order; else NULL."""
    return F.coalesce(as_date(text), *[F.try_to_date(text, f) for f in formats])


def auto_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Timestamp without zone from text: the ISO shapes first, then each of ``formats``."""
    parsed = [F.try_to_timestamp(text, F.lit(f)).cast("timestamp_ntz") for f in formats]
    return F.coalesce(as_timestamp(text), *parsed)


# Marks the end of the wrapper array in ``parse_json_text``.
_END = "#end-of-wrapper#"


def wrap_json_text(text: Column) -> Column:
    """Parse ``text`` inside a wrapper array ending in a sentinel (see ``parse_json_text``)."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def unwrap_json_text(wrapped: Column) -> Column:
    """The parsed value from ``wrap_json_text``; SQL NULL unless the text was one JSON value."""
    complete = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END))
                & (F.array_size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2))
    return F.when(F.coalesce(complete, F.lit(False)), F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_json_text(text: Column) -> Column:
    """Variant from JSON text; SQL NULL when the text is NULL or not valid JSON.

    Spark's parser stops after the first complete value and ignores what
    follows, so ``["a"] x`` would pass. The text is therefore parsed inside
    a wrapper array ending in a sentinel element: it is valid exactly when
    the wrapper parses to two elements, the second being the sentinel.
    Surrounding white space is allowed. Where the result is referenced more
    than once, parse once with ``tessera.operators.pin.with_fields``.
    """
    return unwrap_json_text(wrap_json_text(text))


# Spark's JSON reader takes single quotes and NaN unless told otherwise.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_text(text: Column) -> Column:
    """True when ``text`` is one JSON value; unlike a variant, its objects may repeat a key."""
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == _END), F.lit(False))


def without_json_space(text: Column) -> Column:
    """JSON text without the white space outside its strings; all else stays as written."""
    return F.regexp_replace(text, r'(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+")|\s+', "$1")


def compact_json(variant: Column) -> Column:
    """Compact JSON text of a variant, object keys in ascending order."""
    return F.to_json(variant)


def object_keys(variant: Column) -> Column:
    """Keys of a JSON object as an array; NULL when the value is not an object."""
    return F.map_keys(F.try_variant_get(variant, "$", "map<string,variant>"))


def has_only_key(variant: Column, key: str) -> Column:
    """True when the variant is an object with exactly one key, ``key``."""
    return F.coalesce(object_keys(variant) == F.array(F.lit(key)), F.lit(False))
