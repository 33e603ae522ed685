"""Find benchmark passages in training documents with a positional inverted index.

The index stores where the benchmark's search terms stand in the training documents: one posting
per occurrence with its document, position and the words around it. Every window of the benchmark is
looked up by its rarest terms, so only the postings of rare terms are ever needed: their lists,
shifted by the term's place in the window, are intersected, and the words between must agree.

Frequent words never leave the scan; what is shuffled grows with the matches and with the
occurrences of rare terms. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import small_side, stored
from tessera.llm.text import PLAIN_GAP, ascii_lower, split_words


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Occurrences in ``docs`` (``words``) of each of ``terms`` (``term``)."""
    found = docs.select(F.explode("words").alias("term")).join(small_side(terms), "term").groupBy("term").count()
    return terms.join(found, "term", "left").select("term", F.coalesce("count", F.lit(0)).alias("n"))


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Windows of ``length`` consecutive words: ``item_id, start, window``. Shorter items are one window."""
    last = F.greatest(F.size("words") - length, F.lit(0))
    return (items.filter(F.size("words") > 0)
            .select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
            .select("item_id", "start", F.slice("words", F.col("start") + 1, length).alias("window")))


def positional_postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings ``term, doc_id, at`` of ``terms`` with ``near``: the words up to ``reach`` before and after.

    ``before`` counts how many of ``near`` stand before the term.
    """
    before = F.least(F.col("at"), F.lit(reach))
    return (docs.select("doc_id", "words", F.posexplode("words").alias("at", "term"))
            .join(small_side(terms), "term")
            .select("term", "doc_id", "at", before.alias("before"),
                    F.slice("words", F.col("at") - before + 1, before + reach + 1).alias("near")))


def find_phrases(docs: DataFrame, items: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """Occurrences of the items' windows in ``docs``: ``doc_id, item_id, first, last, exact``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. ``first`` and ``last`` are the first and last
    word of an occurrence, counted from 0. With ``slack`` above 0, proximity matches are returned too:
    the window's two rarest terms stand up to ``slack`` words nearer or farther than in the window, and
    at least half of its other words stand around them; their ``exact`` is false.

    Null and empty texts have no words and match nothing. Repeated rows give one result. Empty tables
    give an empty result.
    """
    # The one-element explode keeps Spark from splitting a text again for every word it looks at.
    words = docs.select("doc_id", F.explode(F.array(split_words(ascii_lower(F.col("text")), PLAIN_GAP))).alias("words"))
    asked = stored(item_windows(items.select("item_id", split_words(ascii_lower(F.col("text")), PLAIN_GAP).alias("words")), length), "windows")
    terms = stored(asked.select(F.explode("window").alias("term")).distinct(), "terms")
    counts = stored(term_counts(words, terms), "term-counts")

    # The two rarest terms of each window; equal windows are looked up once.
    unique = asked.select("window").distinct()
    ranked = Window.partitionBy("window").orderBy("n", "term", "offset")
    rare = (unique.select("window", F.posexplode("window").alias("offset", "term")).join(counts, "term")
            .withColumn("rank", F.row_number().over(ranked)).filter("rank <= 2")
            .groupBy("window").agg(
                F.max(F.when(F.col("rank") == 1, F.struct("term", "offset"))).alias("a"),
                F.max(F.when(F.col("rank") == 2, F.struct("term", "offset"))).alias("b"),
                F.min("n").alias("n")))
    rare = stored(rare.filter("n > 0").select(
        "window", F.col("a.term").alias("term"), F.col("a.offset").alias("offset"),
        F.col("b.term").alias("other"), F.col("b.offset").alias("other_offset")), "rare-terms")
    postings = positional_postings(words, stored(rare.select("term").distinct(), "search-terms"), length - 1 + slack)

    # Intersect the shifted lists: the posting's surroundings hold the second term's positions.
    shift = F.col("before") + F.col("other_offset") - F.col("offset")
    lists = postings.join(small_side(rare), "term")
    start = F.col("before") - F.col("offset")
    exact = (start >= 0) & (F.col("other").isNull() | F.get("near", shift).eqNullSafe(F.col("other")))
    exact = exact & (F.slice("near", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    if slack:
        nearby = F.slice("near", F.greatest(shift - slack, F.lit(0)) + 1, 2 * slack + 1)
        close = F.array_contains(nearby, F.col("other")) & (
            2 * F.size(F.array_intersect("near", "window")) >= F.size(F.array_distinct("window")))
        found = lists.withColumn("exact", exact).filter(F.col("exact") | close)
    else:
        found = lists.filter(exact).withColumn("exact", F.lit(True))
    first = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    found = found.select("doc_id", "window", first.alias("first"), (first + F.size("window") - 1).alias("last"), "exact")
    return found.join(asked, "window").select("doc_id", "item_id", "first", "last", "exact").distinct()


def row_key() -> Column:
    """Tells documents apart whose ids are null or repeat: a hash of ``doc_id`` and ``text``."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def contamination_report(docs: DataFrame, items: DataFrame, length: int = 10, slack: int = 2) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_hit, item_ids, near_item_ids``.

    ``n_hit`` counts the document's words inside any exact occurrence of a window, ``item_ids`` lists the
    benchmark items with occurring windows, sorted. ``near_item_ids`` lists the items that occur only changed a
    little (see ``slack`` in ``find_phrases``). Documents without hits have 0 and empty lists. A document counts for
    itself even if its id is null or another's too; repeated rows have equal results.
    """
    rows = docs.select("doc_id", "text", row_key().alias("_row"))
    found = stored(find_phrases(rows.select(F.col("_row").alias("doc_id"), "text"), items, length, slack), "phrases")
    exact = found.filter("exact")
    # Occurrences in order: each adds the words beyond the furthest one covered so far.
    earlier = Window.partitionBy("doc_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("last").over(earlier), F.lit(-1))
    spans = (exact.select("doc_id", "first", "last").distinct()
             .withColumn("new", F.greatest(F.col("last") - F.greatest(F.col("first") - 1, reached), F.lit(0)))
             .groupBy("doc_id").agg(F.sum("new").alias("n_hit")))
    named = (found.groupBy("doc_id", F.col("item_id").cast("string").alias("item_id")).agg(F.max("exact").alias("exact"))
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("item_ids"),
                                    F.sort_array(F.collect_list(F.when(~F.col("exact"), F.col("item_id")))).alias("near_item_ids")))
    hits = named.join(spans, "doc_id", "left").withColumnRenamed("doc_id", "_row")
    counted = rows.select("doc_id", "_row", F.size(split_words(F.col("text"), PLAIN_GAP)).cast("long").alias("n_words"))
    nothing = F.array().cast("array<string>")
    return counted.join(hits, "_row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", nothing).alias("item_ids"), F.coalesce("near_item_ids", nothing).alias("near_item_ids"))
