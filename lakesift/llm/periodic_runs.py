"""Runs of words that repeat with a fixed period, such as looping generated text.

A run is a stretch of words in which words one period apart are the same,
at least three periods and 24 words long, and as long as it can be. Its
period is the smallest one it has.

Short periods are found by comparing the text with itself at each lag. For
longer ones, seeds come from minimizers at several scales. A scale covers
the periods from ``low + 1`` to ``size`` and looks at the hashes of ``size``
consecutive words. Inside a run, windows one period apart hold the same
hashes, so their minima are the same too, and since a hash spans at least
one period, it recurs exactly one period later and no sooner. Two equal
minima in a row therefore give the period of every run, and only texts that
repeat at that distance give any. The lag of a seed is then compared over
its document, which finds the run's exact ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
#: Longest period found by comparing all words at its lag.
DIRECT_PERIODS = 8
#: Rows whose texts are searched together.
ROWS = 1024

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, different ones for different ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring stretches together."""
    return _mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _over_windows(values: np.ndarray, size: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``size`` values."""
    reach = 1
    while 2 * reach <= size:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def _at_lag(words: np.ndarray, period: int) -> np.ndarray:
    """(start, length) of the longest stretches with this period that are long enough for a run."""
    same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
    same[1:-1] = words[period:] == words[: max(len(words) - period, 0)]
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    lengths = edges[:, 1] - edges[:, 0] + period
    long = lengths >= max(MIN_WORDS, MIN_PERIODS * period)
    return np.stack([edges[long, 0], lengths[long]], axis=1)


def _seeds(words: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
    """(document, lag) pairs among which are those of all runs with more than ``DIRECT_PERIODS`` words a period.

    ``words`` holds documents from the longest to the shortest, each closed
    by a value of its own; ``ends`` says where they end.
    """
    lengths = np.diff(ends, prepend=0) - 1
    found: set[tuple[int, int]] = set()
    hashes, reach, low = _mixed(words.astype(np.uint64)), 1, DIRECT_PERIODS
    while alive := int(np.searchsorted(-lengths, -max(MIN_WORDS, MIN_PERIODS * (low + 1)), "right")):
        size = low * 3 // 2
        window = 2 * low + 3 - size
        hashes = hashes[: ends[alive - 1]]
        while 2 * reach <= size:
            hashes = _joined(hashes[:-reach], hashes[reach:])
            reach *= 2
        rest = size - reach
        keys = _joined(hashes[:-rest], hashes[rest:]) if rest else hashes
        padded = np.pad(_over_windows(keys, window, np.minimum), window - 1)
        places = np.flatnonzero(_over_windows(padded, window, np.maximum) == keys)
        places = places[np.argsort(keys[places], kind="stable")]
        lags = np.diff(places)
        near = (lags > low) & (lags <= size) & (keys[places[1:]] == keys[places[:-1]])
        owners = np.searchsorted(ends, places[:-1][near], "right")
        found.update(zip(owners.tolist(), lags[near].tolist(), strict=True))
        low = size
    return found


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each text, by start, then period; texts are arrays of word numbers."""
    runs: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    order = sorted((i for i, t in enumerate(texts) if len(t) >= MIN_WORDS), key=lambda i: -len(texts[i]))
    if not order:
        return [[] for _ in texts]
    first_free = max(int(texts[i].max()) for i in order) + 1
    words = np.concatenate([part for n, i in enumerate(order) for part in (texts[i], [first_free + n])])
    ends = np.cumsum([len(texts[i]) + 1 for i in order])

    def keep(owner: int, found: np.ndarray, period: int) -> None:
        # A stretch that also has a shorter period is that period's run.
        for start, length in found.tolist():
            known = runs[order[owner]].get((start, length), period)
            runs[order[owner]][start, length] = min(known, period)

    for period in range(1, DIRECT_PERIODS + 1):
        found = _at_lag(words, period)
        owners = np.searchsorted(ends, found[:, 0], "right")
        for owner, row in zip(owners.tolist(), found, strict=True):
            keep(owner, row[None] - [ends[owner] - len(texts[order[owner]]) - 1, 0], period)
    for owner, period in _seeds(words, ends):
        keep(owner, _at_lag(texts[order[owner]], period), period)
    return [sorted((start, length, period) for (start, length), period in own.items()) for own in runs]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that only repeat a run's first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, runs, collapsed): the runs of every text, and the text with only the first period of each.

    Words are what stands between ASCII white space; ``runs`` counts in
    words, by start, then period. ``collapsed`` joins the words kept with
    single spaces. Null and empty texts have no words. Repeated rows give
    repeated results; an empty table gives none. Only a task's own rows are
    in memory, and nothing is shuffled.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                words = [(text or "").encode().split() for text in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, words)])
                numbers = pa.array([w for own in words for w in own], pa.large_binary()).dictionary_encode().indices.to_numpy()
                runs = find_runs([numbers[i:j] for i, j in zip(offsets[:-1], offsets[1:], strict=True)])
                kept = [_collapsed(w, r).decode() for w, r in zip(words, runs, strict=True)]
                rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs]
                columns = [part.column(0), pa.array(rows, kind), pa.array(kept, pa.string())]
                yield pa.record_batch(columns, [id_col, "runs", "collapsed"])

    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
    rows = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("_text"))
    return rows.mapInArrow(search, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most repetitions, and digests of all runs and the collapsed text.

    The run shown is the one whose length holds its period most often (ties:
    the first, then the shorter period), with that number in thousandths in
    ``exponent_milli``; documents without runs have nulls there.
    """
    more = "a.length * b.period > b.length * a.period"
    less = "a.length * b.period < b.length * a.period"
    first = "a.start < b.start OR (a.start = b.start AND a.period < b.period)"
    order = F.expr(f"array_sort(runs, (a, b) -> CASE WHEN {more} THEN -1 WHEN {less} THEN 1 WHEN {first} THEN -1 ELSE 1 END)")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    top = {name: F.get("ranked", F.lit(0))[name] for name in ("start", "length", "period")}
    return periodic_runs(docs).withColumn("ranked", order).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[value.alias(name) for name, value in top.items()],
        F.call_function("div", 1000 * top["length"], top["period"]).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
