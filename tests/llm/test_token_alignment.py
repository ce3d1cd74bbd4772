"""Token alignment against a walk over both token lists, document by document."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from lakesift.llm import token_alignment
from lakesift.llm.token_alignment import LONG_TEXT, Tokenizers, aligned_groups, decode_bitmap, encode_bitmap, score_alignments

TEXTS = {
    1: "The quick brown fox jumps over the lazy dog. " * 3,
    2: "the Quick brown été jumps — über 1234567 x y",
    3: "<|endoftext|> </s> <0x41> are plain text",
    4: "▁ is read as a space, so the bytes differ",
    5: None,
    6: "",
    7: " \n\n\t ",
    8: "漢字 и кириллица \U0001f600\x00",
    9: " " * (LONG_TEXT + 5) + "end",
    10: "the",
}


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def walked(text: str | None, tokenizers: Tokenizers) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Tokens of both sides, groups and links, found token by token."""
    spaced = f" {text}".encode()
    a = tokenizers.long.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = tokenizers.pieces.encode(text) if text else []
    if any(b"".join(names[i] for i in ids) != spaced for names, ids in ((tokenizers.a_bytes, a), (tokenizers.b_bytes, b))):
        return 0, 0, [], []
    owner_a = [i for i, t in enumerate(a) for _ in tokenizers.a_bytes[t]]
    owner_b = [i for i, t in enumerate(b) for _ in tokenizers.b_bytes[t]]
    links = sorted(set(zip(owner_a, owner_b, strict=True)))
    groups: list[tuple[set, set]] = []
    for i, j in links:
        if groups and (i in groups[-1][0] or j in groups[-1][1]):
            groups[-1][0].add(i), groups[-1][1].add(j)
        else:
            groups.append(({i}, {j}))
    written = ["|".join(",".join(str(ids[i]) for i in sorted(own)) for own, ids in zip(g, (a, b), strict=True)) for g in groups]
    return len(a), len(b), written, [(a[i], b[j]) for i, j in links]


@pytest.mark.parametrize("block_links", [1, token_alignment.BLOCK_LINKS])
def test_scores_equal_a_walk_over_the_tokens(spark, folder, monkeypatch, block_links):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    tokenizers = Tokenizers(folder)
    rows = [(k, v, "x") for k, v in [*TEXTS.items(), (1, TEXTS[1])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(2)
    expected = {k: walked(v, tokenizers) for k, v in TEXTS.items()}
    held = Counter(pair for k, _, _ in rows for pair in set(expected[k][3]))
    top: Counter = Counter()
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    found = score_alignments(docs, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(k for k, _, _ in rows)
    for r in found:
        n_a, n_b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(links))
        assert (r.n_best, r.count_sum) == (sum(held[x] == top[x[0]] for x in links), sum(held[x] for x in links))
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    assert {r.doc_id: r.groups for r in aligned_groups(docs, folder).collect()} == {k: ";".join(v[2]) for k, v in expected.items()}
    assert score_alignments(docs.limit(0), folder).count() == 0


def test_bitmaps_return_their_members():
    rng = np.random.default_rng(1)
    for size in (1, 9, 16, 17, 5000, 1 << 16):
        for members in {1, size // 16, size // 16 + 1, size}:
            slots = np.sort(rng.choice(size, max(members, 1), replace=False))
            data = encode_bitmap(slots, size)
            assert decode_bitmap(data, len(slots)).tolist() == slots.tolist()
            assert len(data) <= max(size // 8 + 1, 2)
