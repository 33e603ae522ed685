"""Each operator against a brute-force version or an exact round trip, on small made-up rows.

The rows hold a null and an empty text, a repeated text, a long one and a column whose name clashes
with one that the operators add or use.
"""

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (chat_format, contamination, exact_dedup, lattice, license_scan, near_duplicates, pseudonyms,
                         source_mix, token_shards, toxicity)

SCHEMA = "doc_id long, text string, source string, size string"


def prose(seed, n):
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeiklmnorst") for _ in range(draw.randint(2, 7))) for _ in range(n))


BASE = prose(1, 120)
TEXTS = {
    1: BASE, 2: BASE, 3: BASE + " one more word", 4: None, 5: "", 6: "short text", 7: "Short  text", 8: prose(2, 3000),
    9: prose(3, 90) + " Released under the MIT License. " + prose(4, 20), 10: BASE.upper(), 11: " \n ", 12: prose(5, 60) + "é É",
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None, "x") for i, t in TEXTS.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def test_exact_copies(docs, empty):
    got = {r.doc_id: r for r in exact_dedup.deduplicate(docs).collect()}
    groups = collections.defaultdict(list)
    for i, text in TEXTS.items():
        groups[text or ""].append(i)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.deduplicate(empty).collect() == []


def test_exact_copies_keep_one_of_repeated_rows(docs):
    kept = exact_dedup.deduplicate(docs.union(docs)).filter("kept").collect()
    assert len(kept) == len({t or "" for t in TEXTS.values()})


def test_content_groups_survive_spilling():
    draw = random.Random(7)
    records = [(n, str(draw.randint(0, 300)).encode() * 20) for n in range(3000)]
    want = collections.defaultdict(list)
    for n, content in records:
        want[content].append(n)
    got = {content: sorted(ns) for content, ns in exact_dedup.content_groups(records, memory_bytes=4000)}
    assert got == want


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    draw, rows = random.Random(3), dict(TEXTS)
    passage = prose(50, 60)
    for i in range(100, 160):  # copies with some changed words, and texts that share a passage alone
        parts = (BASE if i % 2 else prose(i, 150) + " " + passage).split()
        for _ in range(draw.randint(0, 6)):
            parts[draw.randrange(len(parts))] = "changed"
        rows[i] = " ".join(parts)
    sets = {}
    for i, text in rows.items():
        w = words(text)
        n = min(5, len(w))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
    group = {i: i for i in rows}
    for a, b in itertools.combinations(sorted(rows), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in rows}
    assert near_duplicates.near_duplicate_groups(empty).collect() == []


def test_tile_links_connect_what_all_pairs_connect():
    draw = np.random.default_rng(2)
    base = np.sort(draw.integers(0, 2 ** 63, 60).astype(np.uint64))
    sets = [np.unique(np.append(draw.permutation(base)[:draw.integers(40, 60)], draw.integers(0, 2 ** 63, 5).astype(np.uint64)))
            for _ in range(60)]

    def groups(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {tuple(i for i in range(len(sets)) if group[i] == g) for g in set(group)}

    pairs = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
             if near_duplicates.similarity(sets[a], sets[b]) >= 0.75]
    found = near_duplicates.tile_links(sets, np.ones(60, bool), np.zeros(60, int), 75)
    assert groups(found) == groups(pairs) and len(pairs) > len(found) > 0


def test_license_phrases_and_spans(spark, docs, empty):
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert [(p.label, p.start) for p in got[9].phrases] == [("mit", 93)]
    assert [(s.label, s.start, s.end) for s in got[9].spans] == [("mit", 90, 94)]
    assert got[4].n_words == got[5].n_words == 0 and not got[4].phrases and not got[8].spans
    assert license_scan.scan_licenses(empty).collect() == []


def test_license_passages_and_complete_texts(spark):
    texts = license_scan.license_texts()
    rows = [(i, f"before {text} after") for i, text in enumerate(texts.values())]
    quotes = {"mit": "the software is provided", "apache-2.0": "Grant of Patent License", "isc": "Permission to use", "mpl-2.0": "Covered Software is provided"}
    for n, (label, start) in enumerate(quotes.items(), 100):
        at = texts[label].lower().index(start.lower())
        rows.append((n, prose(n, 30) + " " + " ".join(texts[label][at:].split()[:60])))
    got = {r.doc_id: r.spans for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, label in enumerate(texts):
        assert any(s.label == label and s.start == 1 and s.coverage > 0.99 for s in got[i]), label
    for n, label in enumerate(quotes, 100):
        assert {s.label for s in got[n]} == {label} and 0 < got[n][0].coverage < 1


def test_suffix_automaton_finds_longest_runs():
    draw = random.Random(4)
    sequences = [[draw.choice([b"a", b"b", b"c"]) for _ in range(12)] for _ in range(4)]
    text = [draw.choice([b"a", b"b", b"c", b"x"]) for _ in range(300)]
    known = {tuple(s[i:j]) for s in sequences for i in range(12) for j in range(i + 1, 13)}
    got = {p: n for p, _, n in license_scan.SuffixAutomaton(sequences).runs(text)}
    for end in range(len(text)):
        want = max((n for n in range(1, 13) if n <= end + 1 and tuple(text[end - n + 1:end + 1]) in known), default=0)
        assert got.get(end, 0) == want


def test_benchmark_windows_match_brute_force(spark, docs, empty):
    items = {"a": " ".join(BASE.split()[30:45]), "b": "short TEXT", "c": None, "d": "", "e": prose(77, 30)}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = {r.doc_id: r for r in contamination.contamination_report(docs, table).collect()}
    for i, text in TEXTS.items():
        w, hit, named = words((text or "").replace(".", " ")), set(), set()
        for item, said in items.items():
            asked = words(said)
            n = min(10, len(asked))
            for k in range(len(asked) - n + 1 if asked else 0):
                for at in range(len(w) - n + 1):
                    if w[at:at + n] == asked[k:k + n]:
                        hit.update(range(at, at + n))
                        named.add(item)
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(w), len(hit), sorted(named)), i
    assert contamination.contamination_report(empty, table).collect() == []
    assert contamination.contamination_report(docs, table.limit(0)).filter("n_hit > 0").count() == 0


def test_proximity_matches(spark):
    items = spark.createDataFrame([("a", "red fox jumps over lazy dogs")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "so a red fox now jumps over lazy old dogs there"), (2, "red dogs")], "doc_id long, text string")
    found = contamination.find_phrases(docs, items, length=6, slack=2)
    assert {(r.doc_id, r.exact) for r in found.collect()} == {(1, False)}


def test_sources_come_near_their_targets(spark, docs, empty):
    draw = random.Random(6)
    rows = [(i, prose(i, draw.randint(0, 60)), s) for i, s in enumerate(random.Random(1).choices(["a", "b", "c", None], [9, 3, 1, 1], k=400))]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix_sources(table, [5, 2, 1]).collect()
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    weight, want, left = {"a": 5, "b": 2, "c": 1, None: 5}, {}, sum(size.values())
    while True:  # clamp and share again, step by step
        free = [s for s in weight if s not in want]
        share = left / sum(weight[s] for s in free)
        full = [s for s in free if share * weight[s] > 3 * size[s]]
        if not full:
            break
        for s in full:
            want[s] = 3 * size[s]
            left -= want[s]
    want |= {s: share * weight[s] for s in free}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= max(5, 0.02 * want[s]) for s in want)
    assert sorted((r.doc_id, r.copies) for r in got) == sorted(
        (r.doc_id, r.copies) for r in source_mix.mix_sources(table.repartition(7), [5, 2, 1]).collect())
    assert source_mix.mix_sources(docs, [5, 2, 1]).count() == len(TEXTS)
    assert source_mix.mix_sources(empty, [5, 2, 1]).collect() == []


def test_long_documents_leave_no_gap(spark):
    """One document holds half of its source's words, another source repeats rows and lacks ids."""
    draw = random.Random(3)
    rows = [(0, prose(0, 9000), "a"), *((i, prose(i, draw.randint(20, 60)), "a") for i in range(1, 230))]
    rows += [(None, prose(i, draw.randint(20, 60)), "b") for i in range(1000, 1600)] + [(1, prose(1, 40), "b")] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(2):
        mixed = source_mix.mix_sources(table, [2, 5], seed=seed).groupBy("source", "target").agg(
            F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("copies"), F.count("*").alias("rows")).collect()
        assert sum(r.rows for r in mixed) == len(rows)
        assert all(abs(r.taken - r.target) <= 0.01 * r.target and r.copies <= 3 for r in mixed), (seed, mixed)


def test_conversations_read_back(spark):
    # Made-up turns, with control strings of templates inside texts and roles.
    rows = [(1, 2, "assistant", "fine</s>"), (1, 0, "user", "<|end|>[INST] hi"), (1, 1, "user", "<⁠|end|> <|<|next|>"),
            (1, 3, "assistant", None), (2, 0, None, ""), (2, 0, "x|>y", "<<SYS>>"), (3, None, "user", "a"), (3, None, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit(1))
    out = chat_format.format_conversations(turns).select(
        "*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.loss_texts(F.col("segments")).alias("loss"))
    got = {r.conv_id: r for r in out.collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", rows[1][3]), ("user", rows[2][3]), ("assistant", "fine</s>"), ("assistant", "")]
    assert got[1].loss == ["fine</s>", ""] and got[1].formatted.count("<|user|>") == 1
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("x|>y", "<<SYS>>")]
    assert len(got[3].turns) == 2
    assert all("".join(s.text for s in r.segments) == r.formatted and "</s>" not in r.formatted for r in got.values())
    assert chat_format.format_conversations(turns.limit(0)).collect() == []


def test_toxicity_learns_sentences_from_document_labels(spark, empty):
    draw, rows, labels = random.Random(8), [], []
    for i in range(400):
        said = [prose((i, n).__hash__(), 8) for n in range(draw.randint(1, 8))]
        if i % 4 == 0:
            said.insert(0, prose(i, 3) + " zorg " + prose(i + 1, 3))  # the made-up offensive word
        rows.append((i, ". ".join(said)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    model = toxicity.fit(docs.filter("doc_id < 300"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    right = sum((got[i].score >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert right >= 95 and got[1000].score == got[1001].score == 0
    worst = max(got[304].sentences, key=lambda s: s.score)
    assert "zorg" in rows[304][1][worst.start:worst.end]
    assert toxicity.score_documents(empty, model).collect() == []


def test_lattice_adds_up_all_segmentations():
    scores = {p: math.log(x) for p, x in {"▁a": .2, "▁": .1, "a": .2, "b": .2, "ab": .1, "▁ab": .1, "bb": .1}.items()}
    model = lattice.Lattice(scores)

    def total(text):
        return sum(math.exp(s) * total(text[len(p):]) for p, s in scores.items() if text.startswith(p)) if text else 1.0

    use = lattice.PieceUse(scores)
    for word in sorted(["abba", "abb", "ab", "b", "bba"]):
        assert model.log_probability(word) == pytest.approx(math.log(total("▁" + word)))
        use.add(word, 2)
    use.settle()
    assert sum(n * len(p) for p, n in use.counts.items()) == pytest.approx(2 * sum(len(w) + 1 for w in ["abba", "abb", "ab", "b", "bba"]))


def test_text_scores(docs, empty):
    got = {r.doc_id: r for r in lattice.score_texts(docs, F.col("doc_id") != 3).collect()}
    counts = collections.Counter(w for i, t in TEXTS.items() if i != 3 for w in [*words(t), None])
    n, v = sum(counts.values()), len(counts)
    for i, text in TEXTS.items():
        tokens = [*words(text), None]
        want = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert got[i].base_score == pytest.approx(want) and got[i].score < 0
    assert lattice.score_texts(empty, F.lit(True)).collect() == []
    assert lattice.score_texts(docs, F.lit(None).cast("boolean")).filter("n_known > 0").count() == 0


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up numbers; the second card has a wrong check digit.
    text = "4111111111111111 4111111111111112 +1 (988) 555-2485, (988) 555-2485 born 1987-02-28 not 1987-02-30 id 123-45-6789"
    docs = spark.createDataFrame([(1, text, "x"), (2, "again 4111111111111111", "x"), (3, None, "x"), (4, "", "x")],
                                 "doc_id long, text string, kinds string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    new = got[1].text.split()
    assert got[1].kinds == ["card", "phone", "phone", "date", "ssn"] and new[1] == "4111111111111112"
    assert new[0] != text[:16] and new[0][0] == "4" and got[2].text == "again " + new[0]
    assert new[3:5] != ["(988)", "555-2485,"] and new[3:5] == [new[5], new[6] + ","]
    assert "1987-02-30" in got[1].text and "1987-02-28" not in got[1].text and "123-45-6789" not in got[1].text
    assert got[3].text is None and got[3].kinds == [] and got[4].text == ""


def test_addresses_and_phones_out_of_use_keep_their_format(spark):
    # Made-up values: two addresses, a version number with five parts, a part above 255, phones without a code in use.
    values = ["97.51.17.173", "0.0.0.0", "1.2.3.4.5", "1.2.3.256", "+1 (017) 555-7713", "(917)055-7713", "(917) 199-0000"]
    docs = spark.createDataFrame([(1, " ; ".join(values))], "doc_id long, text string")
    got = pseudonyms.pseudonymise(docs, "key").first()
    new = got.text.split(" ; ")
    assert got.kinds == ["address"] * 2 + ["phone"] * 3 and new[2:4] == values[2:4]
    assert all(0 <= int(p) < 256 and str(int(p)) == p for a in new[:2] for p in a.split(".")) and new[0] != values[0]
    for old, made in zip(values[4:], new[4:]):
        assert re.sub(r"\d", "9", made[2:]) == re.sub(r"\d", "9", old[2:]) and made != old
        area, exchange = re.findall(r"\d{3}", made.split("(")[1])[:2]
        assert area < "200" or exchange < "200"


def test_pseudonyms_link_every_spelling(spark):
    # Made-up values, each in several spellings.
    spellings = [
        ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"], ["378282246310005", "3782 822463 10005"],
        ["(555) 123-4567", "555-123-4567", "555.123.4567", "+1 555 123 4567", "+15551234567", "1-555-123-4567"],
        ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "+44-20-7946-0958"], ["+49 30 901820", "+49 (30) 901820"],
        ["123-45-6789", "123 45 6789"]]
    dates = ["1987-12-31", "12/31/1987", "31/12/1987", "31.12.1987", "31-12-1987", "1987/12/31"]
    values = [*itertools.chain(*spellings), *dates, "1/5/2019-3/7/2020", "4111 1111 1111 1111 123"]
    left = ["2010 2011 2012 2013 2014", "31.13.1987", "4111 1111 1111 1112", "1.31.12.1987", "+3.14159265"]
    docs = spark.createDataFrame([(1, " ; ".join(values + left) + ".")], "doc_id long, text string")
    got = pseudonyms.pseudonymise(docs, "key").first()
    new = dict(zip(values + left, got.text[:-1].split(" ; ")))
    assert [new[v] for v in left] == left and len(got.kinds) == len(values) + 1

    def bare(value):
        return re.sub(r"\D", "", value.replace("(0)", ""))

    for same in spellings:
        assert len({bare(new[v])[-10:] for v in same}) == 1 and bare(new[same[0]]) != bare(same[0])
        assert all(re.sub(r"\d", "9", new[v]) == re.sub(r"\d", "9", v) for v in same)
    year, month, day = new[dates[0]].split("-")
    assert [new[d] for d in dates[1:]] == [f"{month}/{day}/{year}", f"{day}/{month}/{year}", f"{day}.{month}.{year}",
                                           f"{day}-{month}-{year}", f"{year}/{month}/{day}"] and year + month + day != "19871231"
    assert new["4111 1111 1111 1111 123"] == new["4111 1111 1111 1111"] + " 123"


def test_phones_never_share_a_pseudonym(spark):
    phones = (spark.range(0, 1_000_000, 7).select(F.lpad(F.col("id").cast("string"), 6, "0").alias("c"))
              .select(F.concat(F.lit("("), F.substring("c", 1, 3), F.lit(") "), F.substring("c", 4, 3), F.lit("-0000")).alias("p")))
    new = phones.select(pseudonyms.pseudonym(F.col("p"), "key").value.alias("n"))
    assert new.filter(r"n rlike '^\\(\\d{3}\\) \\d{3}-\\d{4}$'").distinct().count() == phones.count()


def test_shards_do_not_depend_on_the_cores_at_hand(spark, tmp_path):
    spark.range(3000).selectExpr("id AS doc_id", "repeat(concat('w', id, ' '), 5) AS text").repartition(7).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    splits = []
    for cores in (2, 31):
        with token_shards.splits_for(spark, cores):
            splits.append(docs.select("text").rdd.getNumPartitions())
    assert spark.conf.get("spark.sql.leafNodeDefaultParallelism", None) is None and splits[0] < splits[1]
    token_shards.write_shards(docs, str(tmp_path / "s"), length=64, per_shard=16)
    files = [f for f in (tmp_path / "s").iterdir() if f.suffix == ".bin"]
    assert sum(f.stat().st_size for f in files) == 128 * len(list(token_shards.read_sequences(str(tmp_path / "s"), 0, 64, 16)))
    assert all(f.stat().st_size == 128 * 16 for f in sorted(files)[:-1])


def test_permutation_is_one_to_one(spark):
    moved = spark.range(2100).select(pseudonyms.permute(F.col("id"), F.lit(30), F.lit(70), "k", "t").alias("n"))
    assert sorted(r.n for r in moved.collect()) == list(range(2100))
    for total in (1, 2, 5, 1000, 4097):
        assert sorted(token_shards.slots(np.arange(total), total, 9)) == list(range(total))


def test_shards_read_back(docs, empty, tmp_path):
    where = token_shards.write_shards(docs, str(tmp_path / "s"), length=64, per_shard=16).collect()
    held = list(token_shards.read_sequences(str(tmp_path / "s"), 0, 64, 16))
    encoder = token_shards.Encoder()
    for r in where:
        tokens = np.concatenate([held[s] for s in r.slots])[r.offset:r.offset + r.n_tokens]
        assert encoder.encoding.decode(tokens[:-1].tolist()) == (TEXTS[r.doc_id] or "") and tokens[-1] == token_shards.END_OF_TEXT
    resumed = list(token_shards.read_sequences(str(tmp_path / "s"), 21, 64, 16))
    assert len(resumed) == len(held) - 21 and (resumed[0] == held[21]).all()
    assert token_shards.write_shards(empty, str(tmp_path / "e")).collect() == []


@pytest.mark.parametrize("text", ["a  b   c", " lead", "trail ", "x\n y \n\n z", "it's 12 o'clock!  ", "", "é \t é"])
def test_remembered_pieces_encode_like_whole_texts(text):
    encoder = token_shards.Encoder()
    assert encoder.encode(text) == encoder.direct(text)


def test_every_row_counts_for_itself(spark):
    """Null and repeated ids, for near duplicates and benchmark passages; the texts are made up."""
    passage, other = prose(70, 12), prose(71, 40)
    rows = [(None, passage), (None, other), (5, other + " more"), (5, other + " more"), (5, prose(72, 30)), (None, prose(73, 30)), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    near = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near_duplicates.near_duplicate_groups(docs).collect())
    assert near == sorted([(0, 8, 0), (0, 36, 5), (5, 37, 5), (5, 37, 5), (5, 26, 5), (0, 26, 0), (7, 0, 7)])
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    hits = sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in contamination.contamination_report(docs, items).collect())
    assert hits == sorted([(0, 12, 12), (0, 40, 0), (5, 41, 0), (5, 41, 0), (5, 30, 0), (0, 30, 0), (7, 0, 0)])


def test_changed_passages_are_near(spark):
    """A made-up passage with a word put in its middle has no exact window left."""
    words = prose(74, 15).split()
    changed = " ".join([*words[:7], "different", *words[7:]])
    docs = spark.createDataFrame([(1, " ".join(words)), (2, changed), (3, prose(75, 30))], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r.item_ids, r.near_item_ids) for r in contamination.contamination_report(docs, items).collect()}
    assert got == {1: (15, ["a"], []), 2: (0, [], ["a"]), 3: (0, [], [])}


def test_extreme_sentences_have_scores(spark):
    """A sentence whose made-up weights add up beyond what an exponential can hold."""
    model = toxicity.ToxicityModel({"w:" + w: v for w, v in (("good", -900.0), ("bad", 900.0))} | {"good": -900.0, "bad": 900.0}, -1.0)
    docs = spark.createDataFrame([(1, "good good. bad"), (2, "good"), (3, "good good good")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score_documents(docs, model).collect())


def test_roles_named_like_markers(spark):
    """Made-up roles that would read as the template's own markers."""
    roles = ["end", "next", "\u2060end", "<|end|>", "user", ""]
    turns = spark.createDataFrame([(1, n, role, f"hello {n}") for n, role in enumerate(roles)], "conv_id long, turn int, role string, text string")
    row = chat_format.format_conversations(turns).select(chat_format.read_turns(F.col("formatted")).alias("t")).first()
    assert [(t.role, t.text) for t in row.t] == [(role, f"hello {n}") for n, role in enumerate(roles)]
