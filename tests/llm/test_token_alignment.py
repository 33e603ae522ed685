"""Aligned tokens against a plain version that reads every text whole, with both tokenizers' own libraries."""

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import queries, token_alignment

# Made-up texts: white space of all kinds, marks of the tokenizers themselves, control characters, other scripts.
TEXTS = [
    None, "", " ", "a", "  two  spaces ", "tabs\t and\n\nlines \n x", "It's they'll 12345 €5 naïve Straße", "<|endoftext|> </s> <s> <unk>",
    "already▁marked", "emoji 👩‍👩‍👧 漢字かな交じり文 עברית", "no break 　 wide line", "zero\x00byte \x1c\x1d end", "e" * 700, " " * 300 + "x",
    "!?" * 200 + " aa" * 50, "trailing \n", "\r\n \r\n",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def texts():
    draw = random.Random(11)
    said = "the quick über-naïve Éléphant 3.14 don't  , \n \t . (x) réparation aaaa unbelievably https://a.b/c?d=1".split(" ")
    return TEXTS + [" ".join(draw.choices(said, k=draw.randint(1, 60))) for _ in range(150)]


def expected(rows, paths):
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}
    groups, links = [], []
    for text in rows:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in t) for t in a.tokens] if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(n) else p.replace("▁", " ").encode()
                   for n, p in ((n, second.id_to_piece(n)) for n in b)]
        said = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != said or b"".join(b_bytes) != said:
            groups.append([])
            links.append(collections.Counter())
            continue
        found, pending, i, j = [], ([], []), 0, 0
        ends = [0, 0]
        while i < len(a.ids) or j < len(b):
            if ends[0] <= ends[1] and i < len(a.ids):
                pending[0].append(a.ids[i])
                ends[0] += len(a_bytes[i])
                i += 1
            else:
                pending[1].append(b[j])
                ends[1] += len(b_bytes[j])
                j += 1
            if ends[0] == ends[1]:
                found.append(pending)
                pending = ([], [])
        groups.append(found)
        links.append(collections.Counter((x, y) for g in found for x in g[0] for y in g[1]))
    docs = collections.Counter(pair for n in links for pair in n)
    best = collections.defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    out = []
    for found, pairs in zip(groups, links):
        said = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        out.append((sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), pairs.total(),
                    sum(n for p, n in pairs.items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in pairs.items()),
                    hashlib.sha256(said.encode()).hexdigest() if said else ""))
    return out


def test_registered_digest_matches_whole_texts(spark, paths, tmp_path):
    rows = texts()
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, links string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    want = expected(rows, paths)
    for i, text in enumerate(rows):
        assert got[i] == want[i], repr(text)


def test_scores_agree_in_blocks(spark, paths):
    frame = spark.createDataFrame([(i % 40, t) for i, t in enumerate(texts())], "doc_id long, text string")
    aligned = token_alignment.align_texts(frame, *paths).drop("groups")
    counts = token_alignment.count_links(aligned, 32_000)
    whole, parts = (sorted(map(tuple, token_alignment.score_links(aligned, counts, n).collect())) for n in (8_000_000, 100))
    assert whole == parts and len(whole) == len(texts())


def test_empty_table(spark, paths):
    aligned = token_alignment.align_texts(spark.createDataFrame([], "doc_id long, text string"), *paths)
    assert token_alignment.score_links(aligned, token_alignment.count_links(aligned, 32_000)).collect() == []


def test_common_ends_skip_runs():
    draw = random.Random(5)
    for _ in range(300):
        a, b = (sorted({*draw.sample(range(1, 80), draw.randint(0, 60)), 80}) for _ in range(2))
        if draw.random() < 0.5:  # Long stretches that agree at a shift.
            b = sorted({*a, 3, 4} - {draw.choice(a[:-1] or [3])} | {80})
        both = sorted(set(a) & set(b))
        assert token_alignment.common_ends(a, b) == [(a.index(e) + 1, b.index(e) + 1) for e in both]


def test_memory_is_bounded(paths):
    small, large = token_alignment.Aligner(*paths, limit=200), token_alignment.Aligner(*paths)
    want = list(large.align([text or "" for text in texts()]))
    for n, text in enumerate(texts()):
        (counts, groups, links, times), = small.align([text or ""])
        assert (counts, groups, links.tolist(), times.tolist()) == (want[n][0], want[n][1], want[n][2].tolist(), want[n][3].tolist())
        assert small.held < 5_000 < large.held
