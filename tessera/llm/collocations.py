"""Find phrases whose words occur together far more often than apart, by dynamic itemset counting.

The texts are dealt into shards by their hash, which are scanned in turn, again and again. Words are counted from the
start. A longer phrase joins in as soon as both phrases that it is made of, without its last and
without its first word, have reached the threshold; from then on it is counted for one full cycle, until
every shard has been read for it once. So lengths interleave, and most phrases are done after the first
or second cycle.

A phrase that reaches the threshold in the corpus reaches its share of it in one shard at least. That shard is
where it is found, so counts of different shards never have to be brought together. What was found is kept as
one bitmap a length, in which hashes of phrases set bits. Its size is fixed, so it can be sent to every task
however large the corpus is; a wrong bit only has a phrase counted in vain. Which phrases an earlier visit to
a shard has counted follows from the bitmap of that time. A last scan adds up the phrases that are left over all
shards, by their words, and drops those below the threshold.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.text import text_bytes

# Punctuation and line ends part phrases; A-Z are lower-cased and tabs are spaces.
_BREAKS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _BREAKS + b"\t", bytes(range(97, 123)) + b"\n" * len(_BREAKS) + b" ")
CHUNK_BYTES = 8 << 20
RANK_PARTS = 256


class Bitmap:
    """A set of hashes that may claim to hold more than it does, never less."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    def __reduce__(self):
        # Mostly zeros until the corpus is very large, so it travels packed.
        return _unpack_bitmap, (zlib.compress(self.cells.tobytes(), 1),)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        cell = (keys >> np.uint64(6)) & np.uint64(len(self.cells) - 1)
        return (self.cells[cell] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def _unpack_bitmap(packed: bytes) -> Bitmap:
    return Bitmap(np.frombuffer(zlib.decompress(packed), np.uint64))


class Words:
    """The words of some texts of one language in order, with hashes of the phrases that begin at each."""

    def __init__(self, lang: str, texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts).translate(_PLAIN), np.uint8)
        apart = data == 10
        gap = apart | (data == 32)
        edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gap])])
        words = words.dictionary_encode()
        self.lang, self.distinct, self.codes = lang, words.dictionary, words.indices.to_numpy()
        # Whether the next word goes on with the phrase.
        lines = np.searchsorted(np.flatnonzero(apart), starts)
        self.joined = np.append(lines[1:] == lines[:-1], False)[:len(starts)]
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        self.hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in self.distinct.to_pylist()], np.uint64)

    def phrases(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``length`` words: where phrases begin and their hashes, cut to 40 bits to shuffle less."""
        single = self.hashes[self.codes]
        at, keys = np.arange(len(single)), single
        yield at, keys >> np.uint64(24)
        for n in range(1, length):
            go_on = self.joined[at + n - 1]
            at, keys = at[go_on], keys[go_on]
            mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + single[at + n]
            keys = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
            yield at, keys >> np.uint64(24)

    def texts(self, at: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
        """The distinct phrases of ``length`` words that begin at ``at``, and how often each does."""
        first, code = at, self.codes[at].astype(np.int64)
        for n in range(1, length):
            _, code = np.unique(code, return_inverse=True)
            code = code << 32 | self.codes[at + n]
        _, first, counts = np.unique(code, return_index=True, return_counts=True)
        words = [self.distinct.take(pa.array(self.codes[at[first] + n])) for n in range(length)]
        return (words[0] if length == 1 else pc.binary_join_element_wise(*words, b" ")).cast(pa.string()), counts


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The texts (``lang, text``) by language, some megabytes at a time."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            held[lang].append(text)
            size += len(text) + 1
            if size > CHUNK_BYTES:
                yield from (Words(*item) for item in held.items())
                held, size = defaultdict(list), 0
    yield from (Words(*item) for item in held.items())


def _active(filters: list[Bitmap] | None, length: int, at: np.ndarray, keys: np.ndarray, part_at: np.ndarray,
            parts: np.ndarray) -> np.ndarray:
    """Whether phrases of ``length`` words are made of two phrases that ``filters`` hold."""
    if filters is None:
        return np.zeros(len(at), bool)
    if length == 1:
        return np.ones(len(at), bool)
    known = np.zeros(len(part_at) and part_at[-1] + 2, bool)
    known[part_at] = filters[length - 2].holds(parts)
    return known[at] & known[at + 1]


def _count_new(now, before, length: int):
    """Count the phrases that are active now and weren't at the last visit to this shard: ``words, phrase, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _chunks(batches):
            part_at, parts = np.zeros(0, np.int64), np.zeros(0, np.uint64)
            for n, (at, keys) in enumerate(words.phrases(length), 1):
                new = _active(now.value, n, at, keys, part_at, parts) & ~_active(before and before.value, n, at, keys, part_at, parts)
                found, counts = np.unique(keys[new], return_counts=True)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), n, np.int8)), pa.array(found.view(np.int64)),
                                                      pa.array(counts.astype(np.int64))], ["words", "phrase", "n"])
                part_at, parts = at, keys

    return count


def _count_texts(filters, length: int):
    """Count the phrases that ``filters`` hold as text: ``lang, words, phrase, n``; with 0 words, all words of a language."""
    names = ["lang", "words", "phrase", "n"]

    def rows(lang: str, n: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), n, np.int8)),
                                           phrases, pa.array(counts.astype(np.int64))], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _chunks(batches):
            yield rows(words.lang, 0, pa.array([""]), np.array([len(words.codes)]))
            for n, (at, keys) in enumerate(words.phrases(length), 1):
                yield rows(words.lang, n, *words.texts(at[filters.value[n - 1].holds(keys)], n))

    return count


def _found(counts: DataFrame, share: int, before: list[Bitmap]) -> list[Bitmap]:
    """Add the phrases that reach their share of the threshold to the bitmaps, one a length.

    At most ``len(cells)`` rows a bitmap arrive here.
    """
    cells = len(before[0].cells)
    cell = F.shiftrightunsigned("phrase", 6).bitwiseAND(F.lit(cells - 1))
    found = (counts.groupBy("words", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= share)
             .groupBy("words", cell.alias("cell")).agg(F.expr("bit_or(shiftleft(1L, int(phrase & 63)))").alias("mask")).toArrow())
    words, at, masks = (found[name].to_numpy() for name in ("words", "cell", "mask"))
    out = []
    for n, known in enumerate(before, 1):
        joined = known.cells.copy()
        joined[at[words == n]] |= masks[words == n].view(np.uint64)
        out.append(Bitmap(joined))
    return out


def count_phrases(docs: DataFrame, length: int = 3, threshold: int = 10, shards: int = 2, bits: int = 26) -> DataFrame:
    """Count all phrases of 1 to ``length`` words that occur at least ``threshold`` times in a language.

    ``docs`` has ``lang, text``. Returns ``lang, words, phrase, n``, and for each language a row with 0 words and an
    empty phrase that counts all words. Occurrences may overlap. Words stand between spaces and tabs; phrases
    don't cross punctuation (``.,;:!?``) or line ends. Only A-Z are lower-cased. A null text is empty and a null
    language is ``und``; repeated rows count as often as they occur. Other columns are ignored. ``docs`` should be a
    stored table: a shard is the rows whose texts hash to it, and is read from there each time, not copied.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_bytes(F.col("text")).alias("text"))
    shard = F.pmod(F.xxhash64("text"), F.lit(shards))

    send, share = spark.sparkContext.broadcast, -(-threshold // shards)
    filters = [[Bitmap(np.zeros(1 << (bits - 6), np.uint64))] * length]
    sent, step = [send(filters[0])], 0

    def active_since_last_visit() -> bool:
        """The longest phrases make no others active."""
        return any((now.cells != before.cells).any() for now, before in list(zip(filters[step], filters[step - shards]))[:-1])

    while step < shards or active_since_last_visit():
        before = sent[step - shards] if step >= shards else None
        new = (texts.filter(shard == step % shards)
               .mapInArrow(_count_new(sent[step], before, length), "words tinyint, phrase long, n long"))
        filters.append(_found(new, share, filters[step]))
        sent.append(send(filters[-1]))
        step += 1
    filters = sent
    return (texts.mapInArrow(_count_texts(filters[-1], length), "lang string, words tinyint, phrase string, n long")
            .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= threshold) | (F.col("words") == 0)))


def collocations(docs: DataFrame, top: int = 2000, length: int = 3, threshold: int = 10, covered_percent: int = 50,
                 shards: int = 2) -> DataFrame:
    """The strongest phrases of 2 to ``length`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase. Cutting it in two leaves parts that occur ``l`` and ``r`` times; the score, ``a * a / (l * r)``
    in millionths rounded down, is that of the cut with the lowest. ``n`` counts the language's words. A phrase
    goes when a longer one that contains it occurs at least ``covered_percent`` as often. Ties are ranked by
    ``a``, then by the phrase. ``count_phrases`` tells how texts are read; an empty table gives an empty result.
    """
    counts = stored(count_phrases(docs, length, threshold, shards), "phrases")
    known = counts.filter("words > 0").select("lang", "phrase", F.col("n").alias("known"))
    phrases = counts.filter("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))

    at = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = phrases.select("*", at.alias("cut")).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - words)").alias("right"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("known").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("known").alias("r")), ["lang", "right"]))
    # Decimals of 38 digits hold these products.
    exact = F.expr("(1000000 * (cast(a AS decimal(19, 0)) * a)) div (cast(l AS decimal(19, 0)) * r)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("best")))

    # Shorter phrases inside each phrase, with how often the most frequent of those around them occurs.
    words = F.split("phrase", " ")
    inside = (phrases.filter("words > 2").select("lang", "words", words.alias("w"), "a", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
              .select("lang", "w", "a", "size", F.explode(F.expr("sequence(1, words - size + 1)")).alias("first"))
              .select("lang", F.array_join(F.slice("w", F.col("first"), F.col("size")), " ").alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = scored.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    # Ranked in parts first, so that no task sorts all phrases of a frequent language.
    order = [F.desc("best.score"), F.desc("a"), F.col("phrase")]
    ranked = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    totals = counts.filter("words = 0").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("best.l").alias("l"), F.col("best.r").alias("r"), "n",
        F.col("best.score").alias("score"))
