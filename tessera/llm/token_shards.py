"""Write token ids in training order, as shards that can be read from any position.

Every read partition packs its texts into sequences of fixed length. A keyed Feistel permutation
gives each sequence a slot in one global random order; it works on the next power of four, and
values beyond the number of sequences are permuted again until they fall inside (cycle-walking).
The order needs no sort over random keys and no state: any position can be computed on its own.
Slots are split into ranges, and each range becomes one file in which every sequence takes the same
number of bytes. A reader finds slot ``n`` at ``(n % per_shard) * stride`` of file ``n // per_shard``.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.session import fresh_dir

# How the vocabulary's tokenizer splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Where a space is not the first of white space nor just before a word, pieces don't split at it.
_RUN = re.compile(r"\s (?:\s|$)")
END_OF_TEXT = 50256


class Encoder:
    """Byte-level BPE with a memory of the pieces between spaces, which make up most of any text."""

    def __init__(self, path: str | None = None, limit: int = 1_800_000):
        import tiktoken

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as file:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.after_space = _Memory(lambda piece: self.direct(" " + piece), limit)

    def direct(self, text: str) -> bytes:
        return array("H", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's token ids, two bytes each."""
        if _RUN.search(text):
            return self.direct(text)
        first, *rest = text.split(" ")
        return self.direct(first) + b"".join(map(self.after_space.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder_for(path: str | None) -> Encoder:
    """The encoder of this process: it remembers its pieces from task to task."""
    return Encoder(path)


class _Memory(dict):
    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def slots(numbers: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """The places of ``numbers`` in a keyed permutation of ``range(total)``."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for n in range(rounds):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + n * 0xBF58476D1CE4E5B9) % (1 << 64)))
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


@contextmanager
def splits_for(spark: SparkSession, cores: int) -> Iterator[None]:
    """Read tables in the splits that ``cores`` cores get, whatever the cluster has by now.

    Spark sizes splits by the cores at hand, so the loss of an executor would change them between two reads.
    """
    name = "spark.sql.leafNodeDefaultParallelism"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(cores))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)


def write_shards(docs: DataFrame, folder: str | None = None, length: int = 1024, per_shard: int = 16_384, key: int = 29,
                 vocabulary: str | None = None) -> DataFrame:
    """Write the texts of ``docs`` (``doc_id, text``) as shards below ``folder`` and tell where each one is.

    Returns one row per input row: ``doc_id, n_tokens, offset, slots, folder``. The text's tokens, closed by
    an end-of-text id, start at ``offset`` of the sequence in the first slot and go on through the others.
    Null and empty texts are an end-of-text alone; repeated rows are written as often as they occur. An
    empty table writes no shard. Other columns are ignored.

    ``docs`` must be a stored table: it is read twice in the same splits, to count and to write, which takes less
    room than keeping the tokens. Should a partition not hold the same texts the second time, the job stops.
    A shard is written under another name first, so a lost or repeated task leaves no partial file.
    ``folder`` defaults to a new one in the shared checkpoint folder.
    """
    folder = folder or fresh_dir(docs.sparkSession, "token-shards")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    end = np.array([END_OF_TEXT], np.uint16).tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = encoder_for(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = np.array([len(encoder.encode(t)) // 2 + 1 for t in batch.column(1).to_pylist()], np.int64)
            starts = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([part] * len(sizes), pa.int32()),
                                              pa.array(starts), pa.array(sizes)], ["doc_id", "part", "start", "n_tokens"])

    spark = docs.sparkSession
    cores = spark.sparkContext.defaultParallelism
    with splits_for(spark, cores):
        places = stored(rows.mapInArrow(count, "doc_id long, part int, start long, n_tokens long"), "token-places")
    # One number per read partition: where its sequences start among all.
    first, total = {}, 0
    for part in places.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        first[part.part] = (total, part.n)
        total += -(-part.n // length)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, done = encoder_for(vocabulary), bytearray(), 0
        at, expected = first.get(TaskContext.get().partitionId(), (0, 0))

        def sequences(last: bool) -> pa.RecordBatch:
            nonlocal done
            n = len(held) // (2 * length)
            if last and len(held) > n * 2 * length:
                held.extend(end * ((n + 1) * length - len(held) // 2))
                n += 1
            numbers = slots(np.arange(at + done, at + done + n), total, key)
            data = [bytes(held[2 * length * k:2 * length * (k + 1)]) for k in range(n)]
            del held[:2 * length * n]
            done += n
            return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(data, pa.binary())], ["slot", "tokens"])

        seen = 0
        for batch in batches:
            for text in batch.column(1).to_pylist():
                tokens = encoder.encode(text) + end
                seen += len(tokens) // 2
                held += tokens
                if len(held) > 4 << 20:
                    yield sequences(last=False)
        if seen != expected:
            raise RuntimeError("the documents changed between two reads; store them as a table first")
        yield sequences(last=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slots arrive in order; each shard is a run of them."""
        system, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        system.create_dir(root, recursive=True)
        attempt, shard, out, n = TaskContext.get().taskAttemptId(), None, None, 0
        written = []

        def close() -> None:
            if out is not None:
                out.close()
                system.move(f"{shard_path(root, shard)}.{attempt}", shard_path(root, shard))
                written.append((shard, n))

        for batch in batches:
            for slot, tokens in zip(batch.column(0).to_pylist(), batch.column(1)):
                if slot // per_shard != shard:
                    close()
                    shard, n = slot // per_shard, 0
                    out = system.open_output_stream(f"{shard_path(root, shard)}.{attempt}")
                out.write(tokens.as_py())
                n += 1
        close()
        yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in written], pa.int64()), pa.array([n for _, n in written], pa.int64())],
                                         ["shard", "sequences"])

    if total:
        # Each range of slots is a partition of its own: no hashing, and no pass to find the borders.
        ranges = rows.mapInArrow(pack, "slot long, tokens binary").repartitionById(
            -(-total // per_shard), F.floor(F.col("slot") / per_shard).cast("int"))
        with splits_for(spark, cores):
            done = (ranges.sortWithinPartitions("slot").mapInArrow(write, "shard long, sequences long")
                    .agg(F.sum("sequences")).first()[0])
        if done != total:
            raise RuntimeError(f"{done} of {total} sequences were written")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, offsets = [], []
            for part, start, n in zip(*(batch.column(c).to_pylist() for c in ("part", "start", "n_tokens"))):
                found.append(first[part][0] + np.arange(start // length, (start + n - 1) // length + 1))
                offsets.append(start % length)
            sizes = np.cumsum([0, *map(len, found)])
            where = slots(np.concatenate(found), total, key) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens"), pa.array(offsets, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(where))],
                ["doc_id", "n_tokens", "offset", "slots"])

    return places.mapInArrow(locate, "doc_id long, n_tokens long, offset long, slots array<long>").withColumn(
        "folder", F.lit(folder))


def read_sequences(folder: str, slot: int = 0, length: int = 1024, per_shard: int = 16_384) -> Iterator[np.ndarray]:
    """Sequences in training order from ``slot`` on, so that a stopped reader can resume."""
    system, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
        fs.LocalFileSystem(), folder)
    while system.get_file_info(path := shard_path(root, slot // per_shard)).type == fs.FileType.File:
        with system.open_input_file(path) as file:
            file.seek(slot % per_shard * 2 * length)
            while data := file.read(2 * length):
                yield np.frombuffer(data, np.uint16)
                slot += 1
        if slot % per_shard:
            return
