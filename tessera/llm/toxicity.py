"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if at least one of its sentences is. Each sentence gets a probability from a
logistic model over its words and word beginnings, and noisy-or combines them:
``p(document) = 1 - prod(1 - p(sentence))``. Fitting this against document labels teaches the model
which sentences offend, though no sentence was ever labelled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")


def features(word: str) -> list[str]:
    """The word itself and its first four and five letters, marked as beginnings."""
    return [word, *(word[:n] + "-" for n in (4, 5) if len(word) >= n)]


def sentence_features(sentence: str) -> set[str]:
    return {f for word in set(WORD.findall(sentence.lower())) for f in features(word)}


@dataclass
class ToxicityModel:
    """Weights per feature, and the log-odds of a sentence without any known feature."""

    weights: dict[str, float]
    bias: float


class WordWeights(dict):
    """Each word's summed weight, or None if no feature of it is known; filled as words are met."""

    def __init__(self, weights: dict[str, float], limit: int = 500_000):
        super().__init__()
        self.weights, self.limit = weights, limit

    def __missing__(self, word: str) -> tuple[tuple[str, float], ...] | None:
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = tuple((f, self.weights[f]) for f in features(word.lower()) if f in self.weights) or None
        return found


def training_sample(docs: DataFrame, labels: DataFrame, max_documents: int, seed: int) -> DataFrame:
    """Labelled rows (``text``, ``toxic``), thinned by a seeded hash to about ``max_documents``."""
    known = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rows = docs.select("doc_id", "text").join(known, "doc_id")
    share = min(1.0, max_documents / max(1, known.count()))
    return rows.filter(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text", "toxic")


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_features: int = 4000,
        rounds: int = 150, seed: int = 5) -> ToxicityModel:
    """Fit a model to the documents (``doc_id, text``) that have a label (``doc_id, toxic``).

    At most about ``max_documents`` labelled documents are used; of these, the driver gets only the known
    features of each sentence. Features are chosen by how unevenly they occur in toxic and other
    documents. Without labels of both kinds every sentence scores the share of toxic documents.
    """
    sample = stored(training_sample(docs, labels, max_documents, seed).repartition(32), "toxicity-sample")

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[int]] = {}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for feature in sentence_features(text or ""):
                    counts.setdefault(feature, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(counts, pa.string()), "clean": pa.array([c[0] for c in counts.values()], pa.int64()),
            "toxic": pa.array([c[1] for c in counts.values()], pa.int64())})

    size = {bool(r.toxic): r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = size.get(False, 0), size.get(True, 0)
    if not clean or not toxic:
        return ToxicityModel({}, 20.0 if toxic else -20.0)
    counts = (sample.mapInArrow(presence, "feature string, clean long, toxic long").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("clean + toxic >= 4"))
    expected = (F.col("clean") + F.col("toxic")) * (toxic / (clean + toxic))
    surprise = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    chosen = counts.orderBy(F.abs(surprise).desc(), "feature").limit(max_features).select("feature").collect()
    names = sorted(r.feature for r in chosen)
    number = {name: i for i, name in enumerate(names)}

    def instances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [[sorted(number[f] for f in sentence_features(s) if f in number)
                     for s in SENTENCE.findall(text or "")] for text in batch.column(0).to_pylist()]
            # Sentences without a known feature differ in nothing, so they are only counted.
            yield pa.RecordBatch.from_pydict({
                "sentences": pa.array([[s for s in b if s] for b in bags], pa.list_(pa.list_(pa.int32()))),
                "plain": pa.array([sum(not s for s in b) for b in bags], pa.int32()), "toxic": batch.column(1)})

    bags = sample.mapInArrow(instances, "sentences array<array<int>>, plain int, toxic int").toArrow()
    weights, bias = _fit_noisy_or(bags, len(names), rounds)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights) if abs(w) > 1e-3}, bias)


def _fit_noisy_or(bags: pa.Table, n_features: int, rounds: int) -> tuple[np.ndarray, float]:
    """Gradient steps (Adam) on the log-likelihood of the document labels, with a small L2 penalty."""
    sentences = bags.column("sentences").combine_chunks()
    per_bag = np.diff(sentences.offsets.to_numpy())
    inner = sentences.flatten()
    per_sentence = np.diff(inner.offsets.to_numpy())
    feature = inner.flatten().to_numpy()
    row = np.repeat(np.arange(len(per_sentence)), per_sentence)
    bag = np.repeat(np.arange(len(per_bag)), per_bag)
    plain = bags.column("plain").to_numpy()
    label = bags.column("toxic").to_numpy().astype(bool)
    theta = np.append(np.zeros(n_features), -6.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        logit = theta[-1] + np.bincount(row, theta[feature], len(per_sentence))
        p, p_plain = 1 / (1 + np.exp(-logit)), 1 / (1 + np.exp(-theta[-1]))
        # log(1 - p(document)) is the sum over the sentences of log(1 - p(sentence)).
        none = -np.bincount(bag, np.logaddexp(0, logit), len(per_bag)) - plain * np.logaddexp(0, theta[-1])
        some = -np.expm1(np.minimum(none, -1e-9))
        pull = np.where(label, np.exp(none) / some, -1.0)  # of each sentence's p on the log-likelihood
        by_sentence = pull[bag] * p
        gradient = np.bincount(feature, by_sentence[row], n_features + 1)
        gradient[-1] = by_sentence.sum() + (pull * plain).sum() * p_plain
        gradient = gradient / len(label) - 1e-5 * np.append(theta[:-1], 0.0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta = theta + 0.15 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _scorer(model: ToxicityModel, threshold: float):
    """A function that gives a text's score and its offending sentences."""
    known, bias = WordWeights(model.weights), model.bias
    base = math.log1p(math.exp(bias)) if bias < 30 else bias

    def score(text: str) -> tuple[float, list[dict]]:
        none, found = 0.0, []
        for match in SENTENCE.finditer(text):
            hits = {f for word in WORD.findall(match.group()) if (x := known[word]) for f in x}
            if not hits:
                none -= base
                continue
            # Long sentences may add up to values whose exponential no number holds.
            logit = max(-700.0, min(30.0, bias + sum(w for _, w in hits)))
            none -= math.log1p(math.exp(logit))
            found.append({"start": match.start(), "end": match.end(), "score": 1 / (1 + math.exp(-logit))})
        total = -math.expm1(none)
        worst = max(found, key=lambda s: s["score"], default=None)
        return total, [s for s in found if s["score"] >= threshold or total >= threshold and s is worst]

    return score


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Score every row (``doc_id, text``): ``doc_id, score, sentences``.

    ``sentences`` lists the offending sentences as (start, end, score), in characters: those that reach
    ``threshold`` alone, and the worst one if the document reaches it only as a whole. A null or
    empty text has no sentences and scores 0. Repeated rows are scored alike; other columns are ignored.
    """
    place = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_text = _scorer(model, threshold)
        for batch in batches:
            found = [score_text(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in found], pa.float64()),
                                              pa.array([p for _, p in found], place)], ["doc_id", "score", "sentences"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, sentences array<struct<start:long,end:long,score:double>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``threshold``, with all their columns; each row is judged alone."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_text = _scorer(model, threshold)
        for batch in batches:
            yield batch.filter(pa.array([score_text(text or "")[0] < threshold for text in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
