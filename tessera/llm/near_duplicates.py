"""Exact similarity join of documents on their word shingles, and the groups its links form.

Two documents link when ``intersection / union`` of their sets of five-word shingles reaches a
threshold. No link is lost, and no step compares all documents of a group with each other:

1. A document can only have a partner if enough of its shingles occur elsewhere too. Counting
   shingles over all documents rules out nearly every document that isn't a copy of something.
2. Of the others, two that link must share one of their rarest shingles (prefix filter). Documents
   connected by such shingles form a candidate cluster.
3. Every cluster member is compared with one leader. Those that link to it are connected already,
   and the triangle inequality of the Jaccard distance leaves only a shell of them to compare with
   the members that don't.
4. What is left is compared in size-banded tiles. A hashed bitmap per document bounds the overlap
   from above by bit counts; only pairs that pass are intersected exactly. Large tiles are split
   into blocks that are compared pairwise in tasks of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import small_side, stored
from tessera.llm.text import block_count, spaced_words, text_bytes
from tessera.operators.components import connected_components

SHINGLE = 5
BITMAP_BITS = 4096
TILE_DOCUMENTS = 4096
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """64-bit hashes of words, remembered for as long as there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


def shingle_set(data: bytes, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one shingle, an empty one none."""
    words = spaced_words(data)
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ codes[k:len(words) - width + 1 + k]) * _FACTOR
        mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


_SLICED = pa.schema([("slice", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()), ("sizes", pa.binary()),
                     ("codes", pa.binary())])
SLICED = "slice int, block long, ids binary, sizes binary, codes binary"
BLOCK_SHINGLES = 1_000_000


def _deal(sets: Iterator[tuple[int, np.ndarray]], slices: int, code: type) -> Iterator[pa.RecordBatch]:
    """Deal the shingles of some documents at a time, a block, out by hash range: one row per block and range.

    Answers per shingle can then go back to the block in as few rows.
    """
    block, ids, held, size = TaskContext.get().partitionId() << 32, [], [], 0
    for doc_id, codes in sets:
        ids.append(doc_id)
        held.append(codes)
        size += len(codes)
        if size > BLOCK_SHINGLES:
            yield _slices(block, ids, held, slices, code)
            block, ids, held, size = block + 1, [], [], 0
    yield _slices(block, ids, held, slices, code)


def _slices(block: int, ids: list[int], sets: list[np.ndarray], n: int, code: type) -> pa.RecordBatch:
    codes = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    place = (((codes >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(place, kind="stable")
    codes, owner = codes[order].astype(code), owner[order]
    bounds = np.searchsorted(place[order], np.arange(n + 1))
    ids, rows = np.array(ids, np.int64), []
    for k in np.flatnonzero(np.diff(bounds)):
        part = owner[bounds[k]:bounds[k + 1]]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        rows.append((int(k), block, ids[part[starts]].tobytes(), np.diff(starts, append=len(part)).astype(np.uint32).tobytes(),
                     codes[bounds[k]:bounds[k + 1]].tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * 5, _SLICED)],
                                      schema=_SLICED)


def _holders(codes: np.ndarray) -> np.ndarray:
    """How many documents hold each code of one hash range."""
    order = np.argsort(codes)
    runs = np.flatnonzero(np.append(True, np.diff(codes[order]) != 0))
    lengths = np.diff(runs, append=len(codes)).astype(np.int32)
    holders = np.empty(len(codes), np.int32)
    holders[order] = np.repeat(lengths, lengths)
    return holders


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(data, kind) for data in column.to_pylist()]


def shared_shingles(docs: DataFrame, slices: int) -> DataFrame:
    """Per document: ``doc_id, n_shingles, n_shared``, how many of its shingles some other document has.

    32 bits of a hash tell shingles of one range apart. If two collide, a document has a few more
    shared shingles than it should, which costs a comparison later and loses nothing.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        yield from _deal(((doc_id, shingle_set(data.as_py(), known)) for batch in batches
                          for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1))), slices, np.uint32)

    def count(table: pa.Table) -> pa.Table:
        codes = _arrays(table.column("codes"), np.uint32)
        shared = np.split(_holders(np.concatenate(codes)) > 1, np.cumsum([len(c) for c in codes])[:-1])
        sums = [np.add.reduceat(found, np.cumsum(n, dtype=np.int64) - n, dtype=np.int64).astype(np.uint32).tobytes()
                for found, n in zip(shared, _arrays(table.column("sizes"), np.uint32))]
        return pa.table({"block": table.column("block"), "ids": table.column("ids"), "sizes": table.column("sizes"),
                         "shared": pa.array(sums, pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        ids, place = np.unique(np.concatenate(_arrays(table.column("ids"), np.int64)), return_inverse=True)
        n, shared = (np.bincount(place, np.concatenate(_arrays(table.column(c), np.uint32)), len(ids)).astype(np.int64)
                     for c in ("sizes", "shared"))
        return pa.table({"doc_id": ids, "n": n, "shared": shared})

    return (docs.filter("doc_id is not null").select("doc_id", text_bytes(F.col("text"))).mapInArrow(deal, SLICED)
            .groupBy("slice").applyInArrow(count, "block long, ids binary, sizes binary, shared binary")
            .groupBy("block").applyInArrow(total, "doc_id long, n long, shared long").groupBy("doc_id")
            .agg(F.sum("n").alias("n_shingles"), F.sum("shared").alias("n_shared")))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, codes``: the sorted shingle hashes of each document as 64-bit numbers."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            codes = [shingle_set(d.as_py(), known).tobytes() for d in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["doc_id", "codes"])

    return docs.select("doc_id", text_bytes(F.col("text"))).mapInArrow(hashed, "doc_id long, codes binary")


def prefix_keys(sets: DataFrame, slices: int, percent: int) -> DataFrame:
    """``key, id`` for stored sets (``id, codes``): the rarest shingles of every set, one of which two linked sets must share.

    Rarer shingles come first, so a passage that stands in very many documents is in nobody's prefix
    unless the document has little else.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _deal(((set_id, np.frombuffer(codes.as_py(), np.uint64)) for batch in batches
                          for set_id, codes in zip(batch.column(0).to_pylist(), batch.column(1))), slices, np.uint64)

    def rank(table: pa.Table) -> pa.Table:
        """The order of each shingle's frequency; 0 for those of one document alone."""
        codes = _arrays(table.column("codes"), np.uint64)
        ranks = np.ceil(np.log2(_holders(np.concatenate(codes)))).astype(np.uint8)
        parts = [p.tobytes() for p in np.split(ranks, np.cumsum([len(c) for c in codes])[:-1])]
        return table.drop_columns(["slice"]).append_column("ranks", pa.array(parts, pa.binary()))

    def first(table: pa.Table) -> pa.Table:
        """A block is whole again: the first places of each document's order that others share."""
        sizes = np.concatenate(_arrays(table.column("sizes"), np.uint32))
        owner = np.repeat(np.concatenate(_arrays(table.column("ids"), np.int64)), sizes)
        codes = np.concatenate(_arrays(table.column("codes"), np.uint64))
        ranks = np.concatenate(_arrays(table.column("ranks"), np.uint8))
        order = np.lexsort((codes, ranks, owner))
        owner, codes, ranks = owner[order], codes[order], ranks[order]
        starts = np.flatnonzero(np.append(True, np.diff(owner) != 0))
        n = np.diff(starts, append=len(owner))
        place = np.arange(len(owner)) - np.repeat(starts, n)
        kept = (place < np.repeat(n - -(-percent * n // 100) + 1, n)) & (ranks > 0)
        return pa.table({"key": codes[kept].view(np.int64), "id": owner[kept]})

    return (sets.select("id", "codes").mapInArrow(deal, SLICED).groupBy("slice")
            .applyInArrow(rank, "block long, ids binary, sizes binary, codes binary, ranks binary")
            .groupBy("block").applyInArrow(first, "key long, id long"))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted arrays of distinct codes."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return common / (len(a) + len(b) - common)


def tile_links(codes: list[np.ndarray], outer: np.ndarray, block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what can be connected among some sets, comparing only pairs with an outer one.

    ``block`` has two values in a split tile; then only pairs across them count. A pair whose ends
    are connected by earlier links already is skipped.
    """
    order = np.argsort([len(c) for c in codes], kind="stable")
    sizes = np.array([len(codes[i]) for i in order])
    maps = np.zeros((len(codes), BITMAP_BITS // 8), np.uint8)
    for row, i in enumerate(order):
        bits = np.zeros(BITMAP_BITS, bool)
        bits[(codes[i] & np.uint64(BITMAP_BITS - 1)).astype(np.int64)] = True
        maps[row] = np.packbits(bits)
    maps = maps.view(np.uint64)
    outer, block = outer[order], block[order]
    split = block.min() != block.max()
    group, links = np.arange(len(codes)), []
    for row in range(1, len(codes)):
        low = np.searchsorted(sizes[:row], -(-percent * sizes[row] // 100))
        while len(others := low + np.flatnonzero(
                (group[low:row] != group[row]) & (outer[low:row] | outer[row]) & (~split | (block[low:row] != block[row])))):
            # A bit that only one of the two has stands for at least one shingle that the other lacks.
            lacking = np.bitwise_count(maps[others] & ~maps[row]).sum(1, dtype=np.int64)
            beyond = np.bitwise_count(maps[row] & ~maps[others]).sum(1, dtype=np.int64)
            most = np.minimum(sizes[others] - lacking, sizes[row] - beyond)
            for other in others[100 * most >= percent * (sizes[others] + sizes[row] - most)]:
                if _linked(codes[order[other]], codes[order[row]], percent):
                    links.append((int(order[other]), int(order[row])))
                    group[group == group[other]] = group[row]
                    low = other + 1  # all before it are connected or ruled out
                    break
            else:
                break
    return links


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = int(np.isin(a, b, assume_unique=True).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def links_in_clusters(members: DataFrame, percent: int) -> DataFrame:
    """Links (``src, dst``) that connect the sets (``id, codes, cluster``) as all their links would."""
    leaders = members.groupBy("cluster").agg(F.min("id").alias("leader"))
    leaders = leaders.join(members.select(F.col("id").alias("leader"), F.col("codes").alias("leader_codes")), "leader")
    numbers = lambda column: (np.frombuffer(c.as_py(), np.uint64) for c in column)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [similarity(a, b) for a, b in zip(numbers(batch.column("codes")), numbers(batch.column("leader_codes")))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("cluster", "id", "leader", "codes")),
                                              pa.array(1 - np.array(near), pa.float64())],
                                             ["cluster", "id", "leader", "codes", "far"])

    compared = stored(members.join(leaders, "cluster").mapInArrow(
        compare, "cluster long, id long, leader long, codes binary, far double"), "leader-distances")
    reach = 1 - percent / 100
    inner = F.col("far") <= reach + 1e-12
    outside = (compared.filter(~inner).groupBy("cluster").agg(F.min("far").alias("nearest"), F.count("*").alias("n_outer")))
    rest = (compared.join(outside, "cluster").filter(~inner | (F.col("far") >= F.col("nearest") - reach - 1e-9))
            .select("cluster", "id", "codes", (~inner).alias("outer"),
                    F.floor(F.log(F.octet_length("codes") / 8) / math.log(100 / percent) + 1e-9).cast("int").alias("band")))
    # A set belongs to the tile of its band and, as a guest, to the next larger band's.
    tiled = rest.withColumn("tile", F.explode(F.array("band", F.col("band") + 1)))
    blocks = (tiled.groupBy("cluster", "tile").agg(F.ceil(F.count("*") / TILE_DOCUMENTS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tiled = (tiled.join(blocks, ["cluster", "tile"]).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("a", F.least("block", "other")).withColumn("b", F.greatest("block", "other")))

    def tile(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_pylist()
        links = tile_links(list(numbers(table.column("codes"))), np.array(table.column("outer").to_pylist()),
                           np.array(table.column("block").to_pylist()), percent)
        return pa.table({"src": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "dst": pa.array([ids[b] for _, b in links], pa.int64())})

    found = tiled.groupBy("cluster", "tile", "a", "b").applyInArrow(tile, "src long, dst long")
    return compared.filter(inner & (F.col("id") != F.col("leader"))).select(
        F.col("id").alias("src"), F.col("leader").alias("dst")).union(found)


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents (``doc_id, text``) that links connect: ``doc_id, n_shingles, component_id``.

    One row per input row. Two documents link when ``100 * intersection >= percent * union`` of their
    shingle sets; ``component_id`` is the smallest id that links lead to, the document's own included.
    Null and empty texts have no shingles and link with nothing. Every row is a document of its own, whether or not
    its id is null or occurs again; only a group in which all ids are null has a null ``component_id``. Other
    columns are ignored.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row")), "numbered-texts")
    groups = group_numbered(rows.select(F.col("row").alias("doc_id"), "text"), percent).withColumnRenamed("doc_id", "row")
    groups = stored(groups.join(rows.select("row", "doc_id"), "row"), "row-groups")
    names = groups.groupBy("component_id").agg(F.min("doc_id").alias("smallest"))
    return groups.join(names, "component_id").select("doc_id", "n_shingles", F.col("smallest").alias("component_id"))


def group_numbered(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``near_duplicate_groups`` of a stored table whose ``doc_id`` numbers the rows: never null, none twice."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    slices = block_count(docs, block_bytes=24 << 20)
    sizes = stored(shared_shingles(docs, slices), "shingle-counts")
    hopeful = sizes.filter((F.col("n_shared") * 100 >= F.col("n_shingles") * percent))
    sets = shingle_sets(docs.join(small_side(hopeful.select("doc_id")), "doc_id"))
    sets = stored(sets.filter(F.octet_length("codes") > 0).withColumn("digest", F.sha2("codes", 256)), "shingle-sets")
    # Equal sets are one node; the smallest id stands for them.
    same = stored(sets.groupBy("digest").agg(F.min("doc_id").alias("id")), "equal-sets")
    unique = stored(sets.join(same, (sets.digest == same.digest) & (F.col("doc_id") == F.col("id")))
                    .select("id", "codes", same.digest).dropDuplicates(["digest"]).select("id", "codes"), "distinct-sets")
    codes = unique.agg(F.sum(F.octet_length("codes").cast("long"))).first()[0] or 0
    keys = stored(prefix_keys(unique, 1 + codes // (24 << 20), percent), "prefix-keys")
    first = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    pairs = (keys.join(first, "key").filter("id != first")
             .select(F.col("id").alias("src"), F.col("first").alias("dst")).distinct())
    pairs = stored(pairs, "shared-keys")
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    clusters = connected_components(nodes, pairs).withColumnRenamed("component", "cluster")
    links = links_in_clusters(unique.join(clusters, "id"), percent)
    copies = sets.join(same, "digest").filter("doc_id != id").select(F.col("doc_id").alias("src"), F.col("id").alias("dst"))
    links = stored(links.union(copies), "links")
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), links)
    ids = docs.select("doc_id")
    return (ids.join(sizes.select("doc_id", "n_shingles"), "doc_id", "left")
            .join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))
