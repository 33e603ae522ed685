"""Jobs over stored tables: each reads its table whole and returns one row per document or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (chat_format, collocations, contamination, exact_dedup, lattice, license_scan, line_dedup, pseudonyms,
                         source_mix, token_alignment, token_shards as shards, toxicity)
from tessera.llm import near_duplicates as near
from tessera.llm.storage import stored
from tessera.sources.tables import read_table


def _fold(n: int) -> F.Column:
    """Remainder of the id's CRC-32 by ``n``, which splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def _joined(labels) -> F.Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def chat_texts(turns: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from the formatted text and its loss mask."""
    done = chat_format.format_conversations(turns).select(
        "conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat_format.loss_texts(F.col("segments")), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = license_scan.scan_licenses(read_table(spark, root, "documents"))
    starts, named = F.col("phrases.start"), F.col("phrases.label")
    best = F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _joined(named).alias("base_labels"),
        _joined(F.concat(named, F.col("spans.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(best).alias("score"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of every group of identical texts."""
    return exact_dedup.deduplicate(read_table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = source_mix.mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source"), [5, 2, 1])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = contamination.contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "near_item_ids")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that a fifth of the documents is held out from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.fit(docs.filter(_fold(5) != 0), labels)
    return toxicity.score_documents(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near.near_duplicate_groups(read_table(spark, root, "documents"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under the subword lattice, with a fifth held out from training."""
    held_out = _fold(5) == 1
    return lattice.score_texts(read_table(spark, root, "documents"), ~held_out).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal numbers and dates replaced, and the kinds that were found."""
    key = spark.conf.get("spark.tessera.pseudonymKey", "example key")
    return pseudonyms.pseudonymise(read_table(spark, root, "documents").select("doc_id", "text"), key)


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens stand in the shards of a training run."""
    return shards.write_shards(read_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many others repeat, as a digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.keep_lines(docs, line_dedup.keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level, pieces = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = token_alignment.align_texts(read_table(spark, root, "documents"), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    counts = token_alignment.count_links(aligned, token_alignment.PieceTokenizer(pieces).size)
    return token_alignment.score_links(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations.collocations(read_table(spark, root, "documents"))
