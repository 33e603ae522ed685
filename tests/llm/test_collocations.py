"""Collocations against a plain count of all phrases; the texts are made up."""

import collections
import random
import re

import pytest

from tessera.llm import collocations, queries

SCHEMA = "doc_id long, text string, lang string, n string"


def documents():
    draw = random.Random(8)
    words = ["the", "of", "new", "york", "city", "san", "jose", "É", "é", "x\x01y", "and"] + [f"w{n}" for n in range(40)]
    rows = [(0, None, "en"), (1, "", "en"), (2, "New\tYork  City", None)]
    for i in range(3, 420):
        said = []
        for _ in range(draw.randint(0, 60)):
            said += draw.choice([["new", "york"], ["NEW", "York", "city"], ["san", "jose"], ["a", "a", "a"], [draw.choice(words)], [draw.choice(words)]])
            said[-1] += draw.choice(["", "", "", "", ",", ".", "\n", "\r"])
        rows.append((i, draw.choice(" \t").join(said), draw.choice(["en", "en", "fr", None, ""])))
    return rows


def expected(rows, top=2000, length=3, threshold=10, percent=50):
    f, n = collections.Counter(), collections.Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            n[lang] += len(words)
            for k in range(1, length + 1):
                f.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= threshold}
    out = collections.defaultdict(list)
    for (lang, *words), a in found.items():
        k = len(words)
        if any(p[0] == lang and len(p) - 1 > k and 100 * b >= percent * a
               and any(p[i:i + k] == tuple(words) for i in range(1, len(p) - k + 1)) for p, b in found.items()):
            continue
        cuts = [(f[lang, *words[:c]], f[lang, *words[c:]]) for c in range(1, k)]
        score, _, left, right = min((1000000 * a * a // (x * y), c, x, y) for c, (x, y) in enumerate(cuts))
        out[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, x, y, n[lang], -score) for lang, rows in out.items()
                  for rank, (score, a, phrase, x, y) in enumerate(sorted(rows)[:top], 1))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "x") for row in documents()], SCHEMA)


@pytest.mark.parametrize("options", [{}, {"shards": 3, "threshold": 4, "length": 4, "percent": 80, "top": 30}])
def test_phrases_match_a_plain_count(docs, options):
    want = expected(documents(), **{k: v for k, v in options.items() if k != "shards"})
    options = {"covered_percent" if k == "percent" else k: v for k, v in options.items()}
    got = sorted(map(tuple, collocations.collocations(docs, **options).collect()))
    assert got == want and len(want) > 30


def test_crowded_bitmaps_change_nothing(docs):
    """With 64 bits every phrase seems to be active."""
    want, got = (sorted(map(tuple, collocations.count_phrases(docs, bits=bits).collect())) for bits in (20, 6))
    assert got == want


def test_registered_rows_and_empty_table(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, queries.phrase_collocations(spark, str(tmp_path)).collect())) == expected(documents())
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_products_beyond_64_bits(spark, monkeypatch):
    """Counts as large as a web corpus has them."""
    a, x, y = 3_000_000_000_000, 3_000_000_000_001, 7_000_000_000_003
    rows = [("en", 0, "", 10 ** 15), ("en", 1, "p", x), ("en", 1, "q", y), ("en", 2, "p q", a)]
    monkeypatch.setattr(collocations, "count_phrases",
                        lambda docs, *_: spark.createDataFrame(rows, "lang string, words tinyint, phrase string, n long"))
    assert [tuple(r) for r in collocations.collocations(None).collect()] == [
        ("en", 1, "p q", a, x, y, 10 ** 15, 1000000 * a * a // (x * y))]
