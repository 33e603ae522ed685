"""Log-probability of texts under a subword lattice.

The pieces of an existing tokenizer's vocabulary span a lattice over each word, and every way to
cut the word into pieces counts: the forward recursion adds up their probabilities in log space.
Pieces never cross white space, so a text's probability is the product over its words, and each
distinct word needs the recursion once, however often it stands in the corpus.

The vocabulary's own scores start the piece probabilities; rounds of expected counts over the
training words then fit them to the corpus. Words seen in training also carry probability of their
own, discounted, and what the discount frees goes to the lattice.

Documents are dealt into blocks of bounded size. Each block asks for its distinct words only, so
word scores travel once per block and word, never once per occurrence, and no word list is
gathered in one place.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.text import block_count, spaced_words, text_bytes

START = "▁"
WORDS_PER_TASK = 50_000


def vocabulary_scores(path: str | None = None) -> dict[str, float]:
    """Natural-log probabilities of a SentencePiece file's pieces, single bytes included.

    Scores of a merge vocabulary are ranks, which are turned into probabilities by Zipf's law.
    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if min(scores.values()) < -50:
        scores = {piece: -math.log(10 - score) for piece, score in scores.items()}
    total = math.log(sum(math.exp(s) for s in scores.values()))
    return {piece: score - total for piece, score in scores.items()}


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    same = 0
    for x, y in zip(a, b):
        if x != y:
            break
        same += 1
    return same


class Lattice:
    """All segmentations of a word into scored pieces."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # Every ending of a piece, with its score if it is one itself: a search stops where none goes on.
        self.endings: dict[str, float | None] = {p[at:]: None for p in scores for at in range(1, len(p))}
        self.endings.update(scores)
        self.text, self.reached, self.arcs = "", [0.0], []

    def forward(self, text: str) -> float:
        """Log-probability of ``text`` over all its segmentations.

        ``reached[i]`` is that of the first ``i`` letters, ``arcs[i]`` lists (start, score) of the pieces that end
        there. What the text has in common with the one before is kept, which pays off on sorted words.
        """
        same = _common(text, self.text)
        self.text, reached, arcs, get = text, self.reached, self.arcs, self.endings.get
        del reached[same + 1:], arcs[same:]
        for end in range(same + 1, len(text) + 1):
            start = end - 1
            score = get(text[start], 1.0)  # scores are negative: 1 stands for no ending at all
            found = []
            if score is None or score == 1.0:  # the letter is no piece: it goes by its bytes
                found.append((start, sum(self.scores.get(f"<0x{b:02X}>", -20.0) for b in text[start].encode())))
            while score != 1.0:
                if score is not None:
                    found.append((start, score))
                if not start:
                    break
                start -= 1
                score = get(text[start:end], 1.0)
            arcs.append(found)
            terms = [reached[start] + score for start, score in found]
            top = max(terms)
            reached.append(top if len(terms) == 1 else top + log(sum([exp(t - top) for t in terms])))
        return reached[-1]

    def log_probability(self, word: str) -> float:
        return self.forward(START + word)


class PieceUse:
    """Expected number of uses of every piece in words that are given in sorted order.

    How a border's share divides among the pieces that end there depends only on the letters before it.
    Words with a common beginning therefore gather their shares at its end and pass them on once.
    """

    def __init__(self, scores: dict[str, float]):
        self.lattice, self.share = Lattice(scores), [0.0]
        self.counts: dict[str, float] = defaultdict(float)

    def add(self, word: str, times: float) -> None:
        text = START + word
        self.settle(_common(text, self.lattice.text))
        self.lattice.forward(text)
        self.share += [0.0] * (len(text) + 1 - len(self.share))
        self.share[-1] += times

    def settle(self, letters: int = 0) -> None:
        """Hand the shares of all borders beyond the first ``letters`` on to the pieces that end there."""
        share, counts, reached, text = self.share, self.counts, self.lattice.reached, self.lattice.text
        for end in range(len(share) - 1, letters, -1):
            if here := share[end]:
                for start, score in self.lattice.arcs[end - 1]:
                    part = here * exp(reached[start] + score - reached[end])
                    share[start] += part
                    counts[text[start:end]] += part
        del share[letters + 1:]


def fit_pieces(words: DataFrame, scores: dict[str, float], rounds: int) -> dict[str, float]:
    """Re-estimate the piece scores from training words (``word`` as bytes, ``n``).

    What reaches the driver is one number per piece of the vocabulary.
    """
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            use = PieceUse(scores)
            for batch in batches:
                for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    use.add(word.decode(errors="replace"), n)
            use.settle()
            # Letters that went by their bytes are no pieces of the vocabulary.
            used = {piece: n for piece, n in use.counts.items() if piece in scores}
            yield pa.RecordBatch.from_arrays([pa.array(used.keys(), pa.string()), pa.array(used.values(), pa.float64())],
                                             ["piece", "n"])

        used = (words.mapInArrow(expect, "piece string, n double")
                .groupBy("piece").agg(F.sum("n").alias("n")).collect())
        counts = {r.piece: r.n for r in used }
        total = sum(counts.values()) + 0.01 * len(scores)
        scores = {piece: math.log((counts.get(piece, 0.0) + 0.01) / total) for piece in scores}
    return scores


@dataclass
class Totals:
    """Counts over the training tokens; an end token closes every text."""

    words: int
    types: int
    ends: int
    discount: float

    @property
    def tokens(self) -> int:
        return self.words + self.ends

    def base(self, n: int) -> float:
        """log10 probability of a token seen ``n`` times, with half a count added to each."""
        types = self.types + (self.ends > 0)
        return math.log10((n + 0.5) / (self.tokens + 0.5 * (types + 1)))

    def end(self) -> float:
        return math.log10((self.ends + 0.5) / (self.tokens + 1))

    def word(self, n: int, lattice: float) -> float:
        """log10 probability of a word seen ``n`` times whose lattice has the natural-log probability ``lattice``."""
        going_on = math.log10(1 - 10 ** self.end())
        if not self.words:
            return going_on + lattice / math.log(10)
        freed = math.log(self.discount * self.types / self.words) + lattice
        own = max(0.0, n - self.discount) / self.words
        return going_on + (math.log10(own + math.exp(freed)) if own else freed / math.log(10))


def _totals(words: DataFrame, ends: int) -> Totals:
    seen = words.agg(F.sum("n").alias("words"), F.count_if(F.col("n") > 0).alias("types"),
                     F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    # The usual estimate of the absolute discount, from the words seen once and twice.
    discount = (seen.once + 0.5) / (seen.once + 2 * seen.twice + 1)
    return Totals(seen.words or 0, seen.types, ends, discount)


def score_texts(docs: DataFrame, train: Column, vocabulary: str | None = None, rounds: int = 2,
                block_bytes: int = 32 << 20) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``) by a model of the rows where ``train`` is true.

    Returns ``doc_id, trained, n_tokens, n_known, train_tokens, base_score, score``, one row per input row.
    Tokens are the text's lower-cased (A-Z) words between white space and one end. ``n_known`` counts those
    seen in training, ``base_score`` is the log10 probability under smoothed token counts, and ``score`` the
    one under the lattice model. A null or empty text is an end alone. Repeated rows count as often as they
    occur; a null ``train`` is false; other columns are ignored.
    """
    blocks = block_count(docs, block_bytes=block_bytes)
    rows = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(train, F.lit(False)).alias("trained"),
                       text_bytes(F.col("text")).alias("text"))

    def ask(table: pa.Table) -> pa.Table:
        """The block's distinct words with their training occurrences."""
        counts: Counter = Counter()
        others: set[bytes] = set()
        for trained, data in zip(table.column("trained").to_pylist(), table.column("text")):
            (counts if trained else others).update(spaced_words(data.as_py()))
        others -= counts.keys()
        return pa.table({"block": pa.array([table.column("block")[0].as_py()] * (len(counts) + len(others)), pa.int32()),
                         "word": pa.array([*counts, *others], pa.binary()),
                         "n": pa.array([*counts.values(), *[0] * len(others)], pa.int64())})

    asked = stored(rows.groupBy("block").applyInArrow(ask, "block int, word binary, n long"), "block-words")
    words = stored(asked.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # Sorted words share most of their lattice with the word before.
    tasks = max(1, words.count() // WORDS_PER_TASK)
    words = stored(words.repartitionByRange(tasks, "word").sortWithinPartitions("word"), "sorted-words")
    totals = _totals(words, rows.filter("trained").count())
    lattice = Lattice(fit_pieces(words.filter("n > 0"), vocabulary_scores(vocabulary), rounds))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [totals.word(n, lattice.log_probability(word.decode(errors="replace")))
                      for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], ["word", "n", "score"])

    weighed = words.mapInArrow(weigh, "word binary, n long, score double")
    answers = asked.select("block", "word").join(weighed, "word")

    def add_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        base: dict[int, float] = {}
        table = {}
        for word, n, score in zip(*(known.column(c).to_pylist() for c in ("word", "n", "score"))):
            if n not in base:
                base[n] = totals.base(n)
            table[word] = (n > 0, base[n], score)
        end = (totals.ends > 0, totals.base(totals.ends), totals.end())
        out = []
        for data in texts.column("text"):
            found = [table[w] for w in spaced_words(data.as_py())]
            found.append(end)
            seen, plain, score = zip(*found)
            out.append((len(found), sum(seen), math.fsum(plain), math.fsum(score)))
        n_tokens, n_known, plain, score = zip(*out) if out else ((), (), (), ())
        return pa.table({"doc_id": texts.column("doc_id"), "trained": texts.column("trained"),
                         "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
                         "train_tokens": pa.array([totals.tokens] * len(out), pa.int64()),
                         "base_score": pa.array(plain, pa.float64()), "score": pa.array(score, pa.float64())})

    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
