"""Tokenising helpers shared by the text operators.

Word rules work on UTF-8 bytes: every separator is ASCII, so byte translation and
``bytes.split`` give the same words as the regular expressions, many times faster.
Only A-Z are lower-cased; other letters keep their case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What stands between words of letters and digits: ASCII punctuation, white space and controls.
PLAIN_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# White space.
SPACE_GAP = r"[\x20\x09-\x0D]+"

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_PLAIN = bytes.maketrans(_UPPER + _SEPARATORS, _LOWER + b" " * len(_SEPARATORS))


def plain_words(data: bytes) -> list[bytes]:
    """Lower-cased words of letters and digits: what ``PLAIN_GAP`` leaves."""
    return data.translate(_PLAIN).split()


def spaced_words(data: bytes) -> list[bytes]:
    """Lower-cased words between white space."""
    return data.lower().split()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, inside the JVM.

    Pure ASCII texts take the fast built-in ``lower``; the others are translated letter by letter.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER.decode(), _LOWER.decode()))


def split_words(text: Column, gap: str) -> Column:
    """The words between gaps, inside the JVM; an empty array for null."""
    # Splitting is several times faster than extracting matches; only the ends can be empty.
    return F.coalesce(F.array_remove(F.split(text, gap), ""), F.array().cast("array<string>"))


def text_bytes(text: Column) -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def block_count(docs: DataFrame, text: str = "text", block_bytes: int = 32 << 20) -> int:
    """How many blocks of about ``block_bytes`` of text the documents fill (at least one)."""
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(1, -(-total // block_bytes))
