"""Align the tokens of two tokenizers by the bytes that they cover.

Where a token of each tokenizer ends at the same byte, the text can be cut; between two cuts lies a
group of tokens that cover the same bytes. Long stretches pair the tokens one to one, which means that
the arrays of their ends agree at some shift between the indexes. ``common_ends`` compares the arrays at
the shift at hand in pieces of doubling length, jumps over what agrees, resolves the irregular group
that follows token by token, and goes on at the shift that comes out of it.

Neither tokenizer joins a space to what stands before it. So the units between spaces are tokenised and
aligned once each and remembered, and a document's alignment is put together from its units.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.token_shards import SPLIT

# A space after white space: texts that have one are split more carefully.
_RUN = re.compile(r"\s ")
_UNIT_END = re.compile(r"(?<=\S)(?= )")


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """How many tokens of each side are done at every offset where both have a token's end.

    ``a`` and ``b`` are the ascending ends of the tokens and close at the same offset.
    """
    i = j = 0
    done = []
    while i < len(a):
        run, size = 0, 1
        while i + run < len(a) and a[i + run:i + run + size] == b[j + run:j + run + size]:
            run, size = run + size, size * 2
        while size > 1:
            size //= 2
            if a[i + run:i + run + size] == b[j + run:j + run + size]:
                run += size
        run = min(run, len(a) - i)
        done.extend(zip(range(i + 1, i + run + 1), range(j + 1, j + run + 1)))
        i, j = i + run, j + run
        if i < len(a):
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            done.append((i, j))
    return done


class ByteTokenizer:
    """A byte-level BPE vocabulary in JSON, whose ids number the merges in order."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["id"] for token in described["added_tokens"]}
        # Printable bytes stand for themselves, the others for the letters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {
            chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(map(letters.__getitem__, piece)): n for piece, n in described["model"]["vocab"].items() if n not in special}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max([*special, *ranks.values()]) + 1)
        for piece, n in ranks.items():
            self.pieces[n] = piece

    def encode(self, units: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + unit) for unit in units]


class PieceTokenizer:
    """A sentence-piece model with byte fallback; it puts a space before the text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(n) for n in range(self.model.vocab_size())]
        self.pieces = [bytes([int(name[3:5], 16)]) if self.model.is_byte(n) else name.replace("▁", " ").encode()
                       for n, name in enumerate(names)]
        self.size, self.space = len(names), self.model.piece_to_id("▁")

    def encode(self, units: list[str]) -> list[list[int]]:
        return [ids or [self.space] for ids in self.model.encode(units, num_threads=1)]


class _Numbers(dict):
    """Numbers units in the order in which they are first asked for; ``new`` lists those not yet learnt."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, unit: str) -> int:
        self.new.append(unit)
        number = self[unit] = len(self)
        return number


class Aligner:
    """Remembers the alignment of every unit it has met, up to about ``limit`` characters of units."""

    def __init__(self, path_a: str, path_b: str, limit: int = 20_000_000):
        self.paths, self.limit = (path_a, path_b), limit
        self.forget()

    @cached_property
    def tokenizers(self) -> tuple[ByteTokenizer, PieceTokenizer]:
        return ByteTokenizer(self.paths[0]), PieceTokenizer(self.paths[1])

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple([len(piece) for piece in t.pieces] for t in self.tokenizers)

    @cached_property
    def names(self) -> list[str]:
        return [str(n) for n in range(max(map(len, self.sizes)))]

    def forget(self) -> None:
        self.index = _Numbers()
        self.texts: list[str] = []
        # Per unit: tokens of each side, groups, and where its links begin in the arrays below.
        self.counts = np.zeros((0, 3), np.int64)
        self.starts, self.links, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.held = 0

    def learn(self) -> None:
        """Tokenise and align the new units."""
        units, self.index.new = self.index.new, []
        a_side, b_side = self.tokenizers
        pieces, (a_sizes, b_sizes) = b_side.pieces, self.sizes
        counts, ends, links, times = [], [], [], []
        for unit, a, b in zip(units, a_side.encode(units), b_side.encode(units)):
            # A byte-level vocabulary always gives the bytes back; the other may not.
            if b"".join([pieces[n] for n in b]) == (" " + unit).encode():
                done = common_ends(list(accumulate([a_sizes[n] for n in a])), list(accumulate([b_sizes[n] for n in b])))
                self.texts.append(self._groups(a, b, done, links, times))
                counts.append((len(a), len(b), len(done)))
            else:
                self.texts.append("")
                counts.append((0, 0, 0))
            ends.append(len(links))
        self.held += sum(map(len, units)) + 16 * len(units)
        self.counts = np.concatenate([self.counts, np.array(counts, np.int64)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.array(ends, np.int64)])
        self.links = np.concatenate([self.links, np.array(links, np.int64)])
        self.times = np.concatenate([self.times, np.array(times, np.int64)])

    def _groups(self, a: list[int], b: list[int], done: list[tuple[int, int]], links: list[int], times: list[int]) -> str:
        """Adds the groups' links, one after another, and returns the groups as text."""
        names, width, i, j = self.names, len(self.sizes[1]), 0, 0
        parts = []
        for x, y in done:
            if x - i == y - j == 1:
                parts.append(f"{names[a[i]]}|{names[b[j]]}")
                links.append(a[i] * width + b[j])
                times.append(1)
            else:
                firsts, seconds = a[i:x], b[j:y]
                parts.append(f"{','.join([names[n] for n in firsts])}|{','.join([names[n] for n in seconds])}")
                if len(firsts) * len(seconds) < 100:
                    pairs = [p * width + q for p in firsts for q in seconds]
                    links += pairs
                    times += [1] * len(pairs)
                else:  # A long group repeats few ids, so its links are counted, not listed.
                    firsts, seconds = Counter(firsts), Counter(seconds)
                    links += [p * width + q for p in firsts for q in seconds]
                    times += [m * n for m in firsts.values() for n in seconds.values()]
            i, j = x, y
        return ";".join(parts)

    def align(self, texts: list[str]) -> Iterator[tuple[list[int], str, np.ndarray, np.ndarray]]:
        """For every text: tokens of each side, groups and links; the groups as text; distinct links and their counts."""
        if self.held > self.limit:
            self.forget()
        units = [[unit[1:] for unit in _UNIT_END.split(" " + text)] if _RUN.search(" " + text) else text.split(" ")
                 for text in texts]
        numbers = [[self.index[unit] for unit in parts] for parts in units]
        if self.index.new:
            self.learn()
        for text, at in zip(texts, numbers):
            distinct, n = np.unique(np.array(at), return_counts=True)
            counts = self.counts[distinct]
            if not text or not counts[:, 0].all():
                yield [0] * 4, "", self.links[:0], self.times[:0]
                continue
            first = self.starts[distinct]
            sizes = self.starts[distinct + 1] - first
            # The places of all these units' links, one run after another.
            places = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            links, times = self.links[places], self.times[places] * np.repeat(n, sizes)
            order = np.argsort(links)  # The same link may come from several units.
            links = links[order]
            fresh = np.flatnonzero(np.append(True, links[1:] != links[:-1]))
            times = np.add.reduceat(times[order], fresh)
            yield [*(n @ counts).tolist(), int(times.sum())], ";".join([self.texts[u] for u in at]), links[fresh], times


@lru_cache(maxsize=1)
def aligner_for(path_a: str, path_b: str) -> Aligner:
    """The aligner of this process: what one task has learnt helps the next."""
    return Aligner(path_a, path_b)


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align every text: ``doc_id, n_a, n_b, n_groups, n_links, groups, links, times``.

    ``docs`` has ``doc_id, text``; ``path_a`` is a byte-level vocabulary, ``path_b`` a sentence-piece model, and both
    read the text after a space. ``groups`` lists the token ids, as in ``a1,a2|b1;a3|b2,b3``. A link is a token
    of each side in one group. ``links`` holds the distinct pairs of ids as ascending numbers, written as differences
    of 64 bits, and ``times`` how often each occurs, in 32 bits.

    Texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have no tokens: zeros and an
    empty ``groups``. There is one result for every row, whatever its id; other columns are ignored.
    """
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(path_a, path_b)
        for batch in batches:
            for part in range(0, batch.num_rows, 500):  # The groups take several times the room of the texts.
                rows = batch.slice(part, 500)
                counts, groups, links, times = zip(*aligner.align([text or "" for text in rows.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *map(pa.array, np.array(counts).T.copy()), pa.array(groups, pa.string()),
                     pa.array([np.diff(x, prepend=0).tobytes() for x in links], pa.binary()),
                     pa.array([x.astype(np.uint32).tobytes() for x in times], pa.binary())], columns)

    kinds = dict(docs.dtypes)
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kinds['doc_id']}, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, times binary")


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """A few rows at a time with all their links, how often each occurs, and where each row's links begin and end."""
    for batch in batches:
        for part in range(0, batch.num_rows, 500):
            rows = batch.slice(part, 500)
            links = [np.cumsum(np.frombuffer(x, np.int64)) for x in rows.column("links").to_pylist()]
            times = np.frombuffer(b"".join(rows.column("times").to_pylist()), np.uint32).astype(np.int64)
            yield rows, np.concatenate(links), times, np.cumsum([0, *map(len, links)])


def count_links(aligned: DataFrame, width: int) -> DataFrame:
    """In how many rows of ``aligned`` each pair of ids is linked: ``link, n, best``.

    ``best`` is true where no other pair of the same first id has more. ``width`` is the second vocabulary's size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def total() -> pa.RecordBatch:
            links, n = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(links), pa.array(n.astype(np.int64))], ["link", "n"])

        for _, links, _, _ in _links(batches):
            held.append(links)
            size += len(links)
            if size > 8_000_000:
                yield total()
                held, size = [], 0
        yield total()

    counts = aligned.select("links", "times").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("first", F.floor(F.col("link") / width)), "link-counts")
    most = counts.groupBy("first").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "first").select("first", "link", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, block: int = 8_000_000) -> DataFrame:
    """Add to ``aligned`` how its links do in ``counts``: ``n_best`` (links with ``best``) and ``count_sum``.

    The counts are sent to the executors in blocks of about ``block`` pairs, and each block adds its part to the
    rows. How many pairs there can be depends on the vocabularies alone, so a larger corpus needs no more blocks.
    """
    counts = stored(counts, "best-links")
    sizes = counts.groupBy("first").count().orderBy("first").collect()  # One row per id of the first vocabulary.
    cuts, size = [], 0
    for row in sizes:
        if not cuts or size + row["count"] > block:
            cuts.append(row["first"])
            size = 0
        size += row["count"]
    scored = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    context = aligned.sparkSession.sparkContext
    for n, low in enumerate(cuts):
        part = counts.filter(F.col("first") >= low)
        if n + 1 < len(cuts):
            part = part.filter(F.col("first") < cuts[n + 1])
        table = part.select("link", "n", "best").toArrow().sort_by("link")
        known = context.broadcast((table["link"].to_numpy(), table["n"].to_numpy(), table["best"].to_numpy()))
        scored = scored.mapInArrow(_scorer(known), scored.schema)
        if n + 1 < len(cuts):
            scored = stored(scored, "scored-links")
    return scored.drop("links", "times")


def _scorer(known):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for rows, links, times, borders in _links(batches):
            at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
            times = times * (pairs[at] == links)
            for name, values in (("n_best", times * best[at]), ("count_sum", times * n[at])):
                upto = np.append(0, np.cumsum(values))[borders]
                place = rows.schema.get_field_index(name)
                rows = rows.set_column(place, name, pa.array(rows.column(name).to_numpy() + np.diff(upto)))
            yield rows

    return score
