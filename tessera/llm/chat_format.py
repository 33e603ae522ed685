"""Format conversations as one training text each, with a loss mask.

The turns of a conversation are collected as structs and sorted, adjacent turns of one role are
merged into a block by an array aggregation, and the blocks are concatenated:

    <|user|>first<|next|>second<|end|><|assistant|>answer<|end|>

``<|next|>`` keeps the border between merged turns. Control strings inside a text or a role (those
above and the markers listed in ``FOREIGN``) are broken up by a word joiner (U+2060) after their first
character, one more than was there before, so ``read_turns`` restores every text exactly. All of it is
built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END, NEXT = "<|end|>", "<|next|>"
# Markers of other common templates that a trainer's tokenizer may treat as control tokens.
FOREIGN = r"/?s>|/?SYS>>|/?INST\]"
_TAIL = rf"(?=\||>|{FOREIGN})"
_OPEN = rf"([<|\[]⁠*){_TAIL}"
_SHUT = rf"([<|\[]⁠*)⁠{_TAIL}"
# A role of this name would read as a marker.
_MARKER_ROLE = r"^(⁠*)(end|next)$"


def escape(text: Column) -> Column:
    """Break up every control string; ``unescape`` restores the text."""
    return F.regexp_replace(text, _OPEN, "$1⁠")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _SHUT, "$1")


def escape_role(role: Column) -> Column:
    """``escape`` for a role, which must not be the name of a marker either."""
    return F.regexp_replace(escape(role), _MARKER_ROLE, "$1⁠$2")


def unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"^(⁠*)⁠(end|next)$", "$1$2"))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``conv_id, formatted, segments``.

    ``turns`` has ``conv_id, turn, role, text``. ``segments`` are the pieces of ``formatted`` in order, each
    with ``loss`` true where the model is to be trained: the escaped texts of ``loss_role``, without any
    marker. Turns are ordered by ``turn`` (null first), then role and text; repeated rows stay. A null
    role or text counts as empty; a null ``conv_id`` is a conversation of its own. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    escaped = F.transform("turns", lambda t: F.struct(escape_role(t.role).alias("role"), escape(t.text).alias("text")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def add(t: Column, i: Column) -> Column:
        """Open a block, or go on with the last one when the role stays."""
        same = (i > 0) & (F.get("turns", i - 1).role == t.role)
        opening = F.concat(F.when(i == 0, "").otherwise(END), F.lit("<|"), t.role, F.lit("|>"))
        return F.array(segment(F.when(same, NEXT).otherwise(opening), F.lit(False)), segment(t.text, t.role == F.lit(loss_role)))

    # Each turn looks at the one before only, so the work grows with the turns, however many a conversation has.
    pieces = F.concat(F.flatten(F.transform("turns", add)), F.array(segment(F.lit(END), F.lit(False))))
    return (rows.select("conv_id", escaped.alias("turns")).select("conv_id", pieces.alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """Read the original turns back from a formatted text: an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        role = F.substring_index(F.substring(block, 3, 1 << 30), "|>", 1)
        texts = F.split(block.substr(F.char_length(role) + 5, F.char_length(block)), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(unescape_role(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def loss_texts(segments: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text))
