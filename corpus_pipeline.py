"""Turn raw documents into training shards: each stage filters or transforms what the one before kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, near_duplicates, source_mix, token_shards, toxicity
from tessera.llm.storage import small_side, stored
from tessera.sources.tables import read_table

SOURCE_WEIGHTS = [5, 2, 1]


def _without(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``keys`` (``doc_id``)."""
    keys = small_side(stored(keys.distinct().withColumnRenamed("doc_id", "_dropped_row"), "dropped"))
    return docs.join(keys, key == keys["_dropped_row"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model of the labelled ones finds toxic.

    Every row is judged by its own text, so null and repeated ids don't matter. Null and empty texts stay.
    """
    return toxicity.without_toxic(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id, null last.

    Of a repeated row one stays. Null and empty texts all stay.
    """
    # Stored, so that the numbers stay. The columns travel in a struct: whatever their names, none clashes.
    numbered = stored(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")
    groups = near_duplicates.group_numbered(numbered.select(F.col("row").alias("doc_id"), "document.text")).withColumnRenamed("doc_id", "row")
    groups = stored(groups.join(numbered.select("row", "document.doc_id"), "row"), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row")
    kept = groups.groupBy("component_id").agg(first.alias("row"))
    dropped = groups.join(kept, "row", "left_anti").select(F.col("row").alias("doc_id"))
    return _without(numbered, F.col("row"), dropped).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark, word for word.

    Rows are told apart by id and text, so a clean document stays even if another one shares its id.
    """
    row = contamination.row_key()
    found = contamination.find_phrases(docs.select(row.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return _without(docs, row, found.select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words.

    A null source is one of its own. All columns stay as they are, whatever their names.
    """
    # The documents travel in a struct, so that no column of theirs clashes with one that mixing adds.
    packed = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("document"))
    mixed = source_mix.mix_sources(packed, SOURCE_WEIGHTS).filter("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards; returns where each document's tokens are.

    Null and empty texts are an end-of-text token alone, and repeated rows are written as often as they occur.
    """
    return token_shards.write_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
