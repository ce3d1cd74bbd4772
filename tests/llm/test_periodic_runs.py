"""Periodic runs against a brute-force search over all lags."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np

from lakesift.llm.periodic_runs import find_runs, periodic_runs, run_report


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(24, 3 * period):
                found.setdefault((start, i - start + period), period)
            i += i == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    rng = np.random.default_rng(5)

    def text() -> np.ndarray:
        parts = [np.zeros(0, int)]
        for _ in range(rng.integers(0, 6)):
            unit = rng.integers(0, rng.choice([1, 2, 3, 30]), rng.integers(1, 60))
            parts += [np.tile(unit, rng.choice([1, 1, 2, 3, 4, 9])), unit[: rng.integers(0, len(unit))]]
        return np.concatenate(parts)

    texts = [text() for _ in range(400)]
    assert sum(map(len, map(all_runs, texts))) > 100
    assert find_runs(texts) == [all_runs(t.tolist()) for t in texts]


def test_report_of_odd_texts(spark):
    loop = [f"w{i}" for i in range(40)]
    texts = {
        1: " ".join(["start", *loop * 4, "end"]),
        2: "a " * 30 + "b " * 30,
        3: None,
        4: "",
        5: " \n\t",
        6: "a " * 23,
        7: "été x\x0b" * 24,
        8: " ".join(loop * 2000),
    }
    docs = spark.createDataFrame([(k, v, 1) for k, v in [*texts.items(), (1, texts[1])]], "doc_id int, text string, runs int")
    rows = run_report(docs.repartition(3)).collect()
    assert len(rows) == 9 and len({r for r in rows if r.doc_id == 1}) == 1
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = all_runs(words) if len(words) < 1000 else [(0, 80_000, 40)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0
