"""Exact deduplication by grace hashing.

Each task groups its records by complete content: records go to an open-addressing table, and
when they don't fit the memory budget they are first partitioned to spill files, again and again
with another hash seed, until each bucket fits. A first pass does this on the partitions as they
are read, so only one record of each distinct text per partition is shuffled; the second pass
meets all copies of a text in one task. A text that fills a third of the table therefore sends as
many records as there are partitions, not as many as it has copies.
"""

from __future__ import annotations

import os
import struct
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

FAN_OUT = 16
_HEAD = struct.Struct("<qq")


class ContentTable:
    """Open-addressing hash table from complete content to a group number."""

    def __init__(self, slots: int = 1024):
        self.slots = np.full(slots, -1, np.int64)
        self.contents: list[bytes] = []
        self.hashes: list[int] = []

    def group(self, content: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(content)
        at = self._find(code, content)
        if self.slots[at] < 0:
            self.slots[at] = len(self.contents)
            self.contents.append(content)
            self.hashes.append(code)
            if 2 * len(self.contents) > len(self.slots):
                self._grow()
                return len(self.contents) - 1
        return int(self.slots[at])

    def _find(self, code: int, content: bytes | None) -> int:
        mask = len(self.slots) - 1
        at = code & mask
        while (group := self.slots[at]) >= 0 and (
                content is None or self.hashes[group] != code or self.contents[group] != content):
            at = (at + 1) & mask
        return at

    def _grow(self) -> None:
        self.slots = np.full(2 * len(self.slots), -1, np.int64)
        for group, code in enumerate(self.hashes):
            self.slots[self._find(code, None)] = group


def content_groups(records: Iterable[tuple[int, bytes]], memory_bytes: int,
                   depth: int = 0) -> Iterator[tuple[bytes, list[int]]]:
    """Group (number, content) records by equal content: yields (content, numbers).

    At most about ``memory_bytes`` of distinct content is held. Once it is exceeded, the table and
    everything after it go to ``FAN_OUT`` spill files by a hash seeded with the depth, and each file is
    grouped on its own. Copies of a content already in the table need no room for the content, so
    a bucket of equal records always fits.
    """
    table, members, held = ContentTable(), [], 0
    records = iter(records)
    for number, content in records:
        group = table.group(content)
        if group < len(members):
            members[group].append(number)
            continue
        members.append([number])
        held += len(content) + 200
        if held > memory_bytes and len(members) > 1:
            break
    else:
        yield from zip(table.contents, members)
        return
    with tempfile.TemporaryDirectory(prefix="dedup-") as folder:  # this task's own scratch space
        paths = [os.path.join(folder, str(n)) for n in range(FAN_OUT)]
        files = [open(p, "wb") for p in paths]
        try:
            def spill(number: int, content: bytes) -> None:
                out = files[xxhash.xxh3_64_intdigest(content, seed=depth + 1) % FAN_OUT]
                out.write(_HEAD.pack(number, len(content)))
                out.write(content)

            for content, numbers in zip(table.contents, members):
                for number in numbers:
                    spill(number, content)
            del table, members
            for number, content in records:
                spill(number, content)
        finally:
            for file in files:
                file.close()
        for path in paths:
            yield from content_groups(_read_spill(path), memory_bytes, depth + 1)


def _read_spill(path: str) -> Iterator[tuple[int, bytes]]:
    with open(path, "rb") as file:
        while head := file.read(_HEAD.size):
            number, size = _HEAD.unpack(head)
            yield number, file.read(size)


def deduplicate(docs: DataFrame, memory_bytes: int = 64 << 20) -> DataFrame:
    """Group rows (``doc_id``, ``text``) whose texts are identical; the largest ``doc_id`` stays.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``. Null text counts
    as empty. Exactly one row per group is kept: rows that repeat the largest id are told apart by
    where they were read, and a null id is smaller than any other. ``memory_bytes`` bounds the
    distinct content that one task holds.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    local_schema = "doc_id long, row long, part_group long, text_sha256 string, content binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 36
        ids, digests = [], []

        def records() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                ids.extend(batch.column(0).to_pylist())
                digests.append(batch.column(1))
                first = len(ids) - batch.num_rows
                for i, content in enumerate(batch.column(2)):
                    yield first + i, content.as_py()

        groups, shas = [], None
        size = 0
        for content, numbers in content_groups(records(), memory_bytes):
            # The digests are complete only when all records have been read, which is before the first group.
            shas = shas or pa.chunked_array(digests).to_pylist()
            for n in numbers:
                groups.append((ids[n], base + n, base + numbers[0], shas[n], content if n == numbers[0] else None))
            size += len(content)
            if size > 8 << 20 or len(groups) > 20_000:
                yield _batch(groups, _LOCAL)
                groups, size = [], 0
        yield _batch(groups, _LOCAL)

    local = stored(rows.select("doc_id", F.sha2("text", 256), F.col("text").cast("binary"))
                   .mapInArrow(read, local_schema), "exact-groups")
    largest = F.max(F.struct("doc_id", "row"))
    parts = (local.groupBy("part_group").agg(largest.alias("top"), F.count("*").alias("size"))
             .select("part_group", "top.doc_id", "top.row", "size"))
    # Only the first row of a partition's group carries the content.
    unique = local.filter(F.col("content").isNotNull()).select("part_group", "content")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ((n, c.as_py()) for b in batches for n, c in zip(b.column(0).to_pylist(), b.column(1)))
        out = []
        for _, numbers in content_groups(records, memory_bytes):
            first = min(numbers)
            out += [(n, first) for n in numbers]
            if len(out) > 50_000:
                yield _batch(out, _MET)
                out = []
        yield _batch(out, _MET)

    met = (unique.repartition(F.xxhash64("content")).mapInArrow(meet, "part_group long, text_group long"))
    met = stored(met.join(parts, "part_group"), "exact-parts")
    whole = (met.groupBy("text_group").agg(F.max(F.struct("doc_id", "row")).alias("top"),
                                           F.sum("size").alias("group_size")))
    answers = met.select("part_group", "text_group").join(whole, "text_group")
    return local.select("doc_id", "row", "part_group", "text_sha256").join(answers, "part_group").select(
        "doc_id", F.col("top.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("top.row")).alias("kept"),
        "text_sha256")


_LOCAL = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("part_group", pa.int64()),
                    ("text_sha256", pa.string()), ("content", pa.binary())])
_MET = pa.schema([("part_group", pa.int64()), ("text_group", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
