"""Removing byte strings that repeat from earlier documents.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Sorting every suffix of the corpus would answer
this, but takes many times the corpus in shuffled rows. As in suffix sorting
with a difference cover, only a sample of positions is sorted, chosen so
that any two equal strings of ``LENGTH`` bytes contain sampled positions at
the same offset. Here the text itself chooses: every string is represented
by its anchor, the short substring with the smallest hash.

1. Neighbouring strings with the same anchor form a run. Runs are sorted
   into buckets by anchor, and buckets that only one document has are done.
2. A run whose whole stretch of text occurs in an earlier document is
   removed at once.
3. Other runs of a shared bucket are ties, mostly common phrases. Their
   strings, and no others, get longer anchors and are sorted again. The last
   anchors are as long as the strings, which leaves no ties.

Buckets are grouped minimums with map-side combine, and what is joined back
to them is stored first, so that adaptive execution can split hot ones. Each
step's shuffle files are deleted as soon as its result is written, and each
intermediate table once no later step reads it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.llm.tables import Workspace, read_table, shuffles_deleted, stored

LENGTH = 50
#: Anchor lengths in turn. Short ones make few runs, long ones few ties; the last decides every string.
ANCHORS = (24, 40, LENGTH)
#: Strings hashed at a time, which bounds the memory a very long text takes.
BLOCK = 1 << 18
#: A span of strings is one number: the first string's place, then in so many bits how many there are, at most ``BLOCK``.
SPAN_BITS = 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, BLOCK + LENGTH)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK + LENGTH)
_BYTES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)


class Hashes:
    """Hashes of all substrings of a block of bytes, from sums of its weighted bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _UP[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * _DOWN[start]
        mixed ^= mixed >> _HALF
        mixed *= _MIX
        return mixed ^ (mixed >> _HALF)


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int, Hashes]]:
    """(first string, number of strings, hashes) of each block."""
    strings = len(data) - LENGTH + 1
    for first in range(0, strings, BLOCK):
        n = min(BLOCK, strings - first)
        yield first, n, Hashes(data[first : first + n + LENGTH - 1])


def runs_of(data: np.ndarray, size: int, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, stretch, first, n): neighbouring strings with one anchor of ``size`` bytes, and the hash of all their text.

    ``wanted`` marks the strings that take part; all do without it. Where the
    anchor is the string itself, it says all there is to say, and the stretch is 0.
    """
    for offset, n, hashes in _blocks(data):
        lowest = hashes.of(slice(0, n + LENGTH - size), slice(size, n + LENGTH))
        width, places = 1, LENGTH - size + 1
        while width < places:
            step = min(width, places - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        ends = lowest[1:] != lowest[:-1]
        if wanted is not None:
            own = wanted[offset : offset + n]
            ends |= own[1:] != own[:-1]
        last = np.append(np.flatnonzero(ends), n - 1)
        first = np.append(0, last[:-1] + 1)
        if wanted is not None:
            first, last = first[own[first]], last[own[first]]
        stretch = hashes.of(first, last + LENGTH) ^ (last - first).astype(np.uint64) if size < LENGTH else np.zeros(len(first), np.uint64)
        yield lowest[first].view(np.int64), stretch.view(np.int64), first + offset, last - first + 1


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


def _covered(spans: pa.Scalar, places: int, more: int = 0) -> np.ndarray:
    """Which places lie in the given spans, each ``more`` places longer."""
    marks = np.zeros(places + 1, np.int64)
    if spans.is_valid and len(spans.values):
        packed = spans.values.to_numpy()
        first, n = packed >> SPAN_BITS, packed & ((1 << SPAN_BITS) - 1)
        np.add.at(marks, first, 1)
        np.add.at(marks, first + n + more, -1)
    return np.cumsum(marks[:-1]) > 0


def open_runs(data: np.ndarray, spans: pa.Scalar, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The runs of the strings that ``spans`` names, hashing only the bytes of these strings."""
    places = np.flatnonzero(_covered(spans, len(data), LENGTH - 1))
    wanted = _covered(spans, len(data))[places]
    for anchor, stretch, first, n in runs_of(data[places], size, wanted):
        yield anchor, stretch, places[first], n


def _runs(rows: DataFrame, kind: str, size: int, only_anchors: bool = False) -> DataFrame:
    """(doc, anchor, stretch, span) of all strings of (doc, text), or of those that (doc, text, open) names."""
    names = ["anchor"] if only_anchors else ["anchor", "stretch", "span"]

    def gathered(keys: pa.Array, found: list[tuple[int, tuple[np.ndarray, ...]]]) -> pa.RecordBatch:
        texts = np.repeat([i for i, _ in found], [len(runs[0]) for _, runs in found])
        anchor, stretch, first, n = (np.concatenate(c) for c in zip(*(runs for _, runs in found), strict=True))
        columns = [anchor] if only_anchors else [anchor, stretch, (first << SPAN_BITS) | n]
        return pa.record_batch([keys.take(pa.array(texts)), *(pa.array(c) for c in columns)], ["doc", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n_runs = [], 0
            for i, text in enumerate(batch.column(1)):
                data = _bytes(text)
                for runs in open_runs(data, batch.column(2)[i], size) if batch.num_columns > 2 else runs_of(data, size):
                    found.append((i, runs))
                    n_runs += len(runs[0])
                    if n_runs >= 1 << 16:
                        yield gathered(batch.column(0), found)
                        found, n_runs = [], 0
            if found:
                yield gathered(batch.column(0), found)

    return rows.mapInArrow(run, ", ".join([f"doc {kind}", *(f"{c} bigint" for c in names)]))


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, work: Workspace) -> DataFrame:
    """(doc, span): strings of each document, by first byte and number, that an earlier document holds.

    The result reads tables in ``work``.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    kind = rows.schema["doc"].dataType.simpleString()
    repeated = []
    anchors, runs = _runs(rows, kind, ANCHORS[0], only_anchors=True), _runs(rows, kind, ANCHORS[0])
    for longer in (*ANCHORS[1:], None):
        docs_of = anchors.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
        shared = work.stored(docs_of.where("low < high").select("anchor"), "shared-anchors")
        met = work.stored(runs.join(shared, "anchor"), "shared-runs")
        work.drop(runs, shared)
        earliest = work.stored(met.groupBy("anchor", "stretch").agg(F.min("doc").alias("earliest")), "stretches")
        placed = met.join(earliest, ["anchor", "stretch"])
        repeated.append(work.stored(placed.where("doc > earliest").select("doc", "span"), "repeated-spans"))
        if longer is None:
            return reduce(DataFrame.unionByName, repeated)
        stretches = earliest.groupBy("anchor").agg(F.min("earliest").alias("low"), F.max("earliest").alias("high"))
        tied = work.stored(stretches.where("low < high").select("anchor"), "ties")
        ties = placed.where("doc = earliest").join(tied, "anchor", "left_semi")
        by_doc = work.stored(ties.groupBy("doc").agg(F.collect_list("span").alias("open")), "open-runs")
        work.drop(met, earliest, tied)
        anchors = runs = work.stored(_runs(rows.join(by_doc, "doc").select("doc", "text", "open"), kind, longer), "longer-anchors")
        work.drop(by_doc)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_bytes, n_removed, n_spans, kept_sha256, kept) for every document.

    ``kept`` holds the remaining bytes of the UTF-8 text; null texts are
    empty. Rows that repeat an id are one document, rows without an id lose
    nothing, and texts shorter than ``LENGTH`` bytes never do.
    """
    with shuffles_deleted(docs.sparkSession), Workspace() as work:
        spans = repeated_spans(docs, id_col, text_col, work).groupBy("doc").agg(F.collect_list("span").alias("spans"))
        spans = stored(spans, "repeats")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    marked = rows.join(spans, F.col("id") == F.col("doc"), "left").select("id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = _bytes(text)
                gone = _covered(spans, len(data), LENGTH - 1)
                kept = data[~gone].tobytes()
                n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = zip(*out, strict=True) if out else [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)

    schema = f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return marked.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once strings of earlier documents are removed."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
