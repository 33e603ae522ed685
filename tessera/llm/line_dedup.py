"""Drop lines that many documents repeat, leaving each in one document.

Every line long enough to matter becomes a hash with its document and position. The hashes are
partitioned by range and sorted by hash, document (largest id first) and position, so one pass over
a partition sees all places of a line together: the first document keeps it, and once enough others
have followed, their places are marked. What leaves the pass are places, never text; each document's
places end up in one compressed bitmap of the lines to keep.

Ranges are cut between documents, not between hashes, so a line that a third of all documents hold
spreads over many tasks. A line at the border of a range may go on in the next one. Its places are
passed on undecided and settled afterwards by its totals, of which there are two a partition at most.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.text import text_bytes

_PLACE = ["doc_id", "doc", "n_lines", "line", "high", "low"]


def _document() -> Column:
    """Tells documents apart: a hash of id and text."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """128-bit hashes of all lines with at least ``min_chars`` code points between white space, case of A-Z aside."""
    rows = docs.select("doc_id", _document().alias("doc"), text_bytes(F.col("text")).alias("text"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, places, counts, digests = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                lines = text.lower().split(b"\n")
                for place, line in enumerate(lines):
                    key = line.strip()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        owners.append(row)
                        places.append(place)
                        counts.append(len(lines))
                        digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            owner = pa.array(owners, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(owner), batch.column("doc").take(owner), pa.array(counts, pa.int32()),
                 pa.array(places, pa.int32()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], _PLACE)

    return rows.mapInArrow(hashes, f"doc_id {dict(docs.dtypes)['doc_id']}, doc long, n_lines int, line int, high long, low long")


def _mark_places(min_docs: int):
    """Pass over sorted places: those to drop leave with ``docs`` null, undecided ones with their share of ``docs``."""

    def output(rows: pa.RecordBatch, chosen: np.ndarray, docs: np.ndarray | None) -> pa.RecordBatch:
        part = rows.filter(pa.array(chosen))
        share = pa.nulls(part.num_rows, pa.int64()) if docs is None else pa.array(docs[chosen].astype(np.int64))
        return pa.RecordBatch.from_arrays([*part.columns, share], [*_PLACE, "docs"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = settled = keeper = held = before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            high, low, doc = (rows.column(c).to_numpy() for c in ("high", "low", "doc"))
            new_line = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
            new_doc = new_line | np.append(True, doc[1:] != doc[:-1])
            starts = np.flatnonzero(new_line)
            run = np.cumsum(new_line) - 1
            upto = np.cumsum(new_doc)
            n_docs = np.append(upto[starts[1:] - 1], upto[-1]) - upto[starts] + 1
            drop = (upto > upto[starts][run]) & (n_docs >= min_docs)[run]
            key, last = (high[0], low[0]), (high[-1], low[-1])
            share = new_doc.copy()
            share[0] = before != (*key, doc[0])  # The document may go on from the batch before.
            before = (*last, doc[-1])
            first = first or key
            if key == settled:
                drop |= run == 0
            undecided = (high == first[0]) & (low == first[1])
            if undecided.any():
                yield output(rows, undecided, share)
            if (drop & ~undecided).any():
                yield output(rows, drop & ~undecided, None)
            held = None
            if last not in (first, settled):
                if n_docs[-1] >= min_docs:
                    settled, keeper = last, rows.slice(starts[-1], 1)
                else:  # Few documents so far: their places wait for the next batch.
                    held = rows.slice(starts[-1])
        if held is not None:
            doc = held.column("doc").to_numpy()
            yield output(held, np.ones(len(doc), bool), np.append(True, doc[1:] != doc[:-1]))
        elif settled is not None and last == settled:
            # The next range may go on with this line: it needs the totals and the document that keeps it.
            yield output(keeper.set_column(3, "line", pa.array([-1], pa.int32())), np.ones(1, bool), np.array([min_docs]))

    return mark


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines to keep, for every document that loses some: ``doc_id, doc, n_lines, n_dropped, keep``.

    ``docs`` has ``doc_id, text``. Lines end at a newline; they are equal when they agree after white space at
    both ends is stripped and A-Z lower-cased. Of a line with ``min_chars`` code points or more that at least
    ``min_docs`` documents hold, all places go but those in the document with the largest id. ``keep`` is a packed
    bitmap, one bit a line, compressed by zlib; ``unpack`` reads it. ``doc`` tells apart documents that share an id.

    A null id is the smallest. Documents that share an id but not the text count as several, and the repeats of a
    whole row as one, which share a bitmap. Null and empty texts have one empty line. Other columns are ignored.
    """
    places = stored(line_hashes(docs, min_chars), "line-hashes")
    order = ["high", "low", F.desc_nulls_last("doc_id"), F.desc("doc")]
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, doc long, n_lines int, line int, high long, low long, docs long"
    marked = stored(places.repartitionByRange(*order).sortWithinPartitions(*order, "line")
                    .mapInArrow(_mark_places(min_docs), schema), "line-marks")
    undecided = marked.filter("docs IS NOT NULL")
    # At most two lines a partition: the first and the last of its range.
    totals = (undecided.groupBy("high", "low")
              .agg(F.sum("docs").alias("total"), F.max(F.struct("doc_id", "doc")).alias("top"))
              .filter(F.col("total") >= min_docs).select("high", "low", "top"))
    settled = undecided.filter("line >= 0").join(F.broadcast(totals), ["high", "low"]).filter(
        ~(F.col("doc_id").eqNullSafe(F.col("top.doc_id")) & (F.col("doc") == F.col("top.doc"))))
    columns = ["doc_id", "doc", "n_lines", "line"]
    dropped = (marked.filter("docs IS NULL").select(columns).union(settled.select(columns))
               .groupBy("doc_id", "doc", "n_lines").agg(F.collect_list("line").alias("lines")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps, dropped = [], []
            for n, lines in zip(batch.column("n_lines").to_pylist(), batch.column("lines")):
                keep = np.ones(n, bool)
                keep[lines.values.to_numpy()] = False
                dropped.append(n - int(keep.sum()))
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(dropped, pa.int32()), pa.array(maps, pa.binary())],
                ["doc_id", "doc", "n_lines", "n_dropped", "keep"])

    return dropped.mapInArrow(pack, f"doc_id {dict(docs.dtypes)['doc_id']}, doc long, n_lines int, n_dropped int, keep binary")


def unpack(keep: bytes, n_lines: int) -> np.ndarray:
    """The bitmap as booleans, one a line."""
    return np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n_lines).astype(bool)


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``) with only the lines that ``bitmaps`` keep: ``doc_id, text, n_lines, n_dropped``."""
    kept = bitmaps.select(F.col("doc_id").alias("_id"), F.col("doc").alias("_doc"), "n_dropped", "keep")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _document().alias("doc"))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("doc") == F.col("_doc")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column("text").to_pylist(), []
            for row, keep in enumerate(batch.column("keep").to_pylist()):
                counts.append(texts[row].count("\n") + 1)
                if keep is not None:
                    lines = texts[row].split("\n")
                    texts[row] = "\n".join(lines[n] for n in np.flatnonzero(unpack(keep, len(lines))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), batch.column("n_dropped")],
                ["doc_id", "text", "n_lines", "n_dropped"])

    return rows.select("doc_id", "text", F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "keep").mapInArrow(
        cut, f"doc_id {dict(docs.dtypes)['doc_id']}, text string, n_lines long, n_dropped long")
