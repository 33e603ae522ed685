"""Mix sources to target weights by capped water-filling.

Every source gets its weight's share of the total size. A source that would have to repeat more
than ``max_epochs`` times is clamped there, and what it can't take is shared again among the others
by weight, until none is above its cap. Each document is then taken as often as its source's whole
epochs, and once more when its seeded hash falls below the source's threshold, which is placed
where the sizes up to it add up to the fraction that is left. Documents that hold over a hundredth of their source
are chosen first, so that the others can make up for them. A long document at the threshold can still leave
a gap. It is filled in the same way by the documents beyond of at most half its size, so each step at
least halves it. One more document, whose size fits the remainder best, comes last.

The documents are never shuffled: a source's threshold comes from size sums per slice of the hash
range, then from the documents of the one slice where the sum crosses its mark. A source with a
third of all rows costs no more per task than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import small_side, stored
from tessera.llm.text import SPACE_GAP, split_words

SLICES = 4096
LARGE = 100
_END = (1 << 63) - 1


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.size(split_words(text, SPACE_GAP)).cast("long")


def cycle_weights(sources: DataFrame, weights: list[float], source: str) -> DataFrame:
    """Give the sources the ``weights`` in turn, by code point order of their names, null last."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Clamping and resharing ends at a single water level: source ``s`` gets
    ``min(max_epochs * size, level * weight)``. Sources are clamped in the order of the level that fills
    them, so the final level is the first at which the next source isn't full.
    """
    cap = F.lit(float(max_epochs)) * F.col("source_size")
    by_fill = Window.orderBy("fills_at", "cap", "weight")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    levels = (sources.withColumn("cap", cap).withColumn("fills_at", F.col("cap") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    first_open = F.min(F.when(F.col("fills_at") >= F.col("level"), F.struct("fills_at", "cap", "weight", "level")))
    open_level = first_open.over(whole).getField("level")
    return (levels.withColumn("target", F.least("cap", F.coalesce(open_level * F.col("weight"), F.col("cap"))))
            .drop("cap", "fills_at", "level"))


def _take(drawn: DataFrame, rooms: DataFrame) -> DataFrame:
    """Find up to which hash the documents of each source fit into the ``room`` that it has left.

    Only documents of at most ``limit`` words whose hash is beyond ``above`` count. Returns ``k, target, limit``
    with that hash as ``upto``, the ``gap`` that stays, and whether there are ``more`` such documents.
    """
    open_to = F.col("s").eqNullSafe(F.col("k")) & (F.col("n") <= F.col("limit")) & (F.col("draw") > F.col("above"))
    fitting = drawn.join(small_side(rooms), open_to)
    running = F.sum("n").over(Window.partitionBy("k").orderBy("slice"))
    slices = fitting.groupBy("k", "room", "slice").agg(F.sum("n").alias("n")).withColumn("running", running)
    # The slice in which the running size passes the room, and the room that is left at its start.
    passed = F.struct("slice", (F.col("room") - F.col("running") + F.col("n")).alias("left"))
    sums = stored(slices.groupBy(F.col("k").alias("c")).agg(
        F.max("running").alias("total"),
        F.min(F.when(F.col("running") > F.col("room"), passed)).alias("at")), "mix-slices")
    inside = (fitting.join(small_side(sums), F.col("k").eqNullSafe(F.col("c")) & (F.col("slice") == F.col("at.slice")))
              .withColumn("running", F.sum("n").over(
                  Window.partitionBy("k").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)))
              .filter(F.col("running") <= F.col("at.left"))
              .groupBy(F.col("k").alias("i")).agg(F.max("draw").alias("last"), F.max("running").alias("used")))
    start = F.shiftleft(F.col("at.slice"), 63 - SLICES.bit_length() + 1)
    more = F.col("at").isNotNull()
    return (rooms.join(sums, F.col("k").eqNullSafe(F.col("c")), "left").join(inside, F.col("k").eqNullSafe(F.col("i")), "left")
            .select("k", "target", "limit",
                    F.when(more, F.coalesce("last", F.greatest(start - 1, "above"))).otherwise(F.lit(_END)).alias("upto"),
                    F.when(more, F.col("at.left") - F.coalesce("used", F.lit(0)))
                    .otherwise(F.col("room") - F.coalesce("total", F.lit(0))).alias("gap"), more.alias("more")))


def _choose_large(drawn: DataFrame, sources: DataFrame) -> DataFrame:
    """Add to ``sources`` which documents of over a hundredth of the source are taken once more, and the ``room`` beside them.

    They are taken by their hash, like the others, but only if they fit, and always if the rest can't fill the room.
    A source has fewer than ``LARGE`` of them.
    """
    large = (drawn.join(small_side(sources.select(F.col("s").alias("k"), F.col("source_size"))), F.col("s").eqNullSafe(F.col("k")))
             .filter(F.col("n") * LARGE > F.col("source_size")).groupBy("k", "draw").agg(F.sum("n").alias("n"))
             .groupBy("k").agg(F.array_sort(F.collect_list(F.struct("draw", "n"))).alias("large")))
    mark = F.col("rest") / F.col("source_size") * float(1 << 63)

    def choose(state: Column, doc: Column) -> Column:
        others = state.others - doc.n
        take = (doc.n <= state.room) & ((doc.draw < mark) | (state.room > others))
        return F.struct((state.room - F.when(take, doc.n).otherwise(F.lit(0))).alias("room"), others.alias("others"),
                        F.when(take, F.concat(state.picked, F.array(doc.draw))).otherwise(state.picked).alias("picked"))

    start = F.struct(F.col("rest").alias("room"), F.col("source_size").alias("others"), F.array().cast("array<bigint>").alias("picked"))
    large_or_none = F.coalesce("large", F.array().cast("array<struct<draw:bigint,n:bigint>>"))
    return (sources.join(large, F.col("s").eqNullSafe(F.col("k")), "left")
            .withColumn("chosen", F.aggregate(large_or_none, start, choose))
            .select(*sources.columns, "chosen.room", "chosen.picked"))


def _fill_gaps(drawn: DataFrame, sources: DataFrame, tolerance: float) -> DataFrame:
    """Per source, the ``steps`` that take documents, and the ``gap`` that they leave.

    A step takes the documents of at most ``limit`` words whose hash isn't beyond ``upto``.
    """
    rooms = sources.select(F.col("s").alias("k"), "target", F.floor(F.col("source_size") / LARGE).alias("limit"),
                           F.lit(-1).cast("long").alias("above"), "room")
    steps = None
    while steps is None or not rooms.isEmpty():
        step = stored(_take(drawn, rooms), "mix-step")
        steps = step if steps is None else steps.union(step)
        rooms = step.filter(F.col("more") & (F.col("gap") > tolerance * F.col("target"))).select(
            "k", "target", F.floor(F.col("gap") / 2).alias("limit"), F.col("upto").alias("above"), F.col("gap").alias("room"))
    return steps.groupBy("k").agg(F.collect_list(F.struct("limit", "upto")).alias("steps"), F.min("gap").alias("gap"))


def _taken(size: Column, draw: Column) -> Column:
    """Whether a document is taken once more than the whole epochs of its source."""
    return F.exists("steps", lambda step: (size <= step.limit) & (draw <= step.upto)) | F.array_contains("picked", draw)


def mix_sources(docs: DataFrame, weights: list[float], max_epochs: float = 3.0, seed: int = 17,
                id_column: str = "doc_id", text: str = "text", source: str = "source", tolerance: float = 0.01) -> DataFrame:
    """Decide how often each document of ``docs`` enters the mix.

    Returns every input row with the columns ``size`` (words), ``source_size``, ``target`` (its source's)
    and ``copies`` added, replacing input columns of those names. Null is a source like any other.
    Documents without words have size 0; they are taken with the whole epochs of their source, and a
    source without words has target 0 and no copies. A source misses its target by more than the share
    ``tolerance`` only if no document fits what is missing. The result depends on ids, texts and the seed alone,
    so a rerun agrees; rows that repeat both id and text share one decision. An empty table gives an empty result.
    """
    added = {"size", "source_size", "target", "copies"}
    docs = docs.select([c for c in docs.columns if c not in added])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text)), 1)
    part = F.shiftright(draw, 63 - SLICES.bit_length() + 1)
    # Sizes are counted once; the steps below read this narrow table.
    drawn = stored(docs.select(F.col(source).alias("s"), part.alias("slice"), draw.alias("draw"),
                               word_count(F.col(text)).alias("n")), "document-sizes")
    sources = drawn.groupBy("s").agg(F.sum("n").alias("source_size"))
    sources = fill_targets(cycle_weights(sources, weights, "s"), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = (sources.withColumn("whole", F.floor(epochs + 1e-9))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    sources = stored(_choose_large(drawn, stored(sources, "mix-sources")), "mix-large")
    gaps = stored(_fill_gaps(drawn, sources, tolerance).join(
        sources.select("s", "picked"), F.col("s").eqNullSafe(F.col("k"))).drop("s"), "mix-gaps")

    # One more document closes the gap: the one whose size fits best, with all its repeated rows.
    miss = F.abs(F.col("n") - F.col("gap"))
    closing = (drawn.join(small_side(gaps), F.col("s").eqNullSafe(F.col("k")))
               .filter((miss < F.col("gap")) & ~_taken(F.col("n"), F.col("draw"))).groupBy(F.col("k").alias("f"), F.col("gap").alias("open"))
               .agg(F.min(F.struct(miss.alias("miss"), "draw")).getField("draw").alias("closing")))
    closing = stored(closing, "mix-closing")
    closing = (drawn.join(small_side(closing), F.col("s").eqNullSafe(F.col("f")) & (F.col("draw") == F.col("closing")))
               .groupBy("f", "open", "closing").agg(F.sum("n").alias("n")).filter(F.abs(F.col("n") - F.col("open")) < F.col("open")))
    bounds = (sources.drop("picked").join(gaps.drop("target"), F.col("s").eqNullSafe(F.col("k")), "left")
              .join(closing, F.col("s").eqNullSafe(F.col("f")), "left")
              .select("s", "source_size", "target", F.struct("whole", "steps", "picked", "closing").alias("take")))
    bounds = small_side(stored(bounds, "mix-takes"))
    # The documents travel in a struct, so that none of their columns clashes with the bounds'.
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source).alias("from"), draw.alias("draw"),
                         word_count(F.col(text)).alias("size"))
    once_more = _taken(F.col("size"), F.col("draw")) | (F.col("draw") == F.coalesce("closing", F.lit(-1)))
    return (packed.join(bounds, F.col("from").eqNullSafe(F.col("s"))).select("*", "take.*")
            .select("doc.*", "size", "source_size", "target", (F.col("whole") + once_more.cast("int")).cast("long").alias("copies")))
