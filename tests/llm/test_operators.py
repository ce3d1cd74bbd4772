"""The training-data operators against brute-force versions on small, odd tables.

All texts, names and numbers are made up for the tests.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakesift.llm import (
    contamination,
    licenses,
    packing,
    personal_data,
    quality,
    repeats,
    simhash,
    toxicity,
    vector_search,
)

rng = np.random.default_rng(3)
VOCABULARY = [f"w{i}" for i in range(400)]
SHARED = " ".join(rng.choice(VOCABULARY, 70))


def prose(n: int) -> str:
    return " ".join(rng.choice(VOCABULARY, n))


TEXTS = {
    1: prose(80),
    2: f"{prose(30)} {SHARED} {prose(20)}",
    3: SHARED,
    4: SHARED,
    5: f"{SHARED.upper()}, {prose(5)}",
    6: None,
    7: "",
    8: " \n\t",
    9: "é" * 90,
    10: "a " * 4000,
    11: f"x{'é' * 90}",
    12: "one two",
}


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with null, empty, repetitive and copied texts, and columns named like internal ones."""
    rows = [(k, v, None, "src", 7, "extra") for k, v in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, doc string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_contamination(spark, docs, none):
    passage = SHARED.split()[5:20]
    items = spark.createDataFrame(
        [(1, " ".join(passage)), (2, "One, two!"), (3, None), (None, SHARED), (10, "nowhere to be found")],
        "item_id int, text string",
    )
    rows = {r.doc_id: r for r in contamination.contamination(docs, items).collect()}
    assert set(rows) == set(TEXTS)
    for key in (2, 3, 4, 5):
        assert (rows[key].n_hit, rows[key].n_items, rows[key].contaminated) == (15, 1, True)
    assert (rows[12].n_words, rows[12].n_hit, rows[6].n_words, rows[10].n_words) == (2, 2, 0, 4000)
    assert not rows[1].contaminated
    assert contamination.contamination(none, items).count() == 0
    assert not contamination.contamination(docs, items.limit(0)).where("contaminated").count()


def test_repeated_rows_are_contaminated_too(spark):
    docs = spark.createDataFrame([(1, SHARED), (1, SHARED), (2, "one two"), (3, "alone"), (3, "alone")], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(SHARED.split()[5:20])), (2, "alone")], "item_id int, text string")
    rows = contamination.contamination(docs, items).collect()
    assert sorted((r.doc_id, r.n_hit, r.contaminated) for r in rows) == [(1, 15, True), (2, 0, False), (3, 1, True)]


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red x green blue"), (2, "red y y y green blue")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "red green blue")], "item_id int, text string")
    phrases, _ = contamination.phrases_of(items, "item_id", "text")
    index = contamination.build_index(docs, "doc_id", "text", phrases)
    assert {r.doc for r in contamination.proximity_matches(index, phrases, 1).collect()} == {1}


def test_packing_keeps_every_token_and_limit(spark, docs, none):
    examples = docs.withColumn("prompt", F.lit("say it")).repartition(2)
    path = packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    limits = (64, 3, 40)
    rows = packing.pack_examples(examples, "doc_id", "text", path, "prompt", limits, with_ids=True).collect()
    tokens, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(tokens[r.doc_id])
        tokens[r.doc_id] += r.ids
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append(r)
    encoder = packing.WordIds(path).tokenizer
    for key, text in TEXTS.items():
        parts = [encoder.encode(t, add_special_tokens=False).ids for t in ("say it", text or "")]
        assert tokens[key] == [*parts[0], *parts[1], packing.END_ID]
    for own in sequences.values():
        assert (sum(r.length for r in own), len(own), sum(r.loss_tokens for r in own)) <= (64, 3, 40)
        assert len(own) <= 3 and sum(r.loss_tokens for r in own) <= 40
    assert packing.packed_documents(none).count() == 0


def test_many_short_texts_fill_their_sequences():
    pieces = [packing.Piece(i, 0, 11, 0) for i in range(100_000)]
    done, _ = packing.pack(pieces, (2048, 2048, 2048))
    assert sum(p.end - p.start for own in done for p in own) == 1_100_000
    assert len(done) == -(-1_100_000 // 2048)


def test_words_encoded_together_keep_their_ids():
    path = packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    words = ["Straße", "été", "\u0958\u0905", "漢字", "x", "it's", "don", "ǅ", "İstanbul", "e\u0301a", "a1b", "..."]
    for own in (words, words[:2]):
        ids = packing.WordIds(path)
        found = ids.encode(packing.pa.array([*own, " ".join(own)]))
        expected = [ids.tokenizer.encode(w, add_special_tokens=False).ids for w in [*own, " ".join(own)]]
        assert [np.frombuffer(f, "<u4").tolist() for f in found] == expected


def test_simhash_components(spark, docs, none):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert prints[6] == prints[7] == prints[8] == 0
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_duplicates(none).count() == 0


def test_documents_without_ids_stay_once(spark):
    texts = [(None, SHARED), (None, SHARED), (None, "red green blue"), (1, "one two three"), (None, "one two three"), (2, "four five six")]
    docs = spark.createDataFrame([(k, v, "en") for k, v in texts], "doc_id long, text string, lang string")
    kept = simhash.drop_near_duplicates(docs)
    expected = [(None, SHARED, "en"), (None, "red green blue", "en"), (1, "one two three", "en"), (2, "four five six", "en")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
    items = spark.createDataFrame([(1, "red green blue")], "item_id int, text string")
    assert sorted(r.text for r in contamination.drop_contaminated(kept, items).collect()) == sorted([SHARED, "one two three", "four five six"])


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_exactly_the_close(spark, distance):
    base = [0, 1, 3, 7, 1 << 62, (1 << 62) | 12, 0b1111 << 20, 0b1 << 20]
    prints = spark.createDataFrame([(b,) for b in base], "print long")
    from lakesift.operators.graph import linked_components

    found = {r.node: r.component for r in linked_components(simhash.links_within(prints, distance)).collect()}
    group = {b: b for b in base}
    for _ in base:
        for a in base:
            for b in base:
                if (a ^ b).bit_count() <= distance:
                    group[a] = min(group[a], group[b])
    assert {b: found.get(b, b) for b in base} == group


def test_vector_search(spark):
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [1.0, None]), (303, [float("nan")]), (304, [0.5])]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = {tuple(r) for r in vector_search.top_matches(rows, "vec_id", "embedding", F.col("vec_id") % 50 == 0).collect()}
    usable = {r.vec_id: r.embedding for r in rows.collect() if r.vec_id not in (301, 302, 303)}
    whole = {k: [int(np.floor(x * 256)) for x in v] + [0] * (6 - len(v)) for k, v in usable.items()}
    expected = set()
    for q in (k for k in whole if k % 50 == 0):
        scores = sorted((-int(np.dot(whole[q], v)), k) for k, v in whole.items() if k != q)[:5]
        expected |= {(q, i, k, -s) for i, (s, k) in enumerate(scores, 1)}
    assert found == expected
    assert vector_search.top_matches(rows.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0


def test_vector_search_sends_no_vectors_through_the_driver(spark):
    rows = spark.range(9000).selectExpr("id AS vec_id", "array(sin(id), cos(id), sin(7 * id)) AS embedding")
    found = vector_search.top_matches(rows, "vec_id", "embedding", F.col("vec_id") % 50 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 180 * 5


def test_licenses(spark):
    text = f"{prose(50)}\nLicensed under the  Apache\nLicense, version 1.1. {prose(50)} released under the MIT license"
    rows = spark.createDataFrame([(1, text), (2, "the license under"), (3, None)], "doc_id int, text string")
    assert [(r.doc_id, r.license) for r in licenses.license_notices(rows, "doc_id", "text").collect()] == [
        (1, "apache-notice"),
        (1, "mit-notice"),
    ]
    assert licenses.align("abcxde", "zabcyde") == [(0, 1), (1, 2), (2, 3), (4, 5), (5, 6)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under the GNU General Public License, version 2", "gpl-short"),
        ("Licensed under the Mozilla Public License, version 2", "mpl-short"),
        ("Licensed under CC BY-SA 4.0", "cc-by-sa-notice"),
        ("Released under the BSD License", "bsd-short"),
        ("Licensed under the GNU Lesser General Public License", "lgpl-short"),
        (
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
            "option) any later version.",
            "gpl-header",
        ),
        (licenses.TEMPLATES["gpl-3-text"], "gpl-3-text"),
        (licenses.TEMPLATES["mit-text"], "mit-text"),
    ],
)
def test_licenses_are_told_apart(text, expected):
    found = licenses.Scanner(licenses.TEMPLATES).scan(f"{prose(300)} {text} {prose(300)}", 0.8)
    assert [name for name, *_ in found] == [expected]


def without_repeats(texts):
    """{id: (kept bytes, bytes removed, removed runs)}, string by string."""
    seen, out = set(), {}
    for key, text in sorted(texts.items()):
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, string in enumerate(strings):
            if string in seen:
                gone[i : i + 50] = True
        seen.update(strings)
        runs = re.findall("x+", "".join("x" if g else " " for g in gone))
        out[key] = np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), len(runs)
    return out


def test_repeats(docs, none):
    rows = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows} == without_repeats(TEXTS)
    assert repeats.remove_repeats(none).count() == 0


def test_repeats_of_common_phrases(spark):
    """Phrases shorter and longer than a string, repeated letters of different lengths, and what differs right beside them."""
    phrases = [" ".join(rng.choice(VOCABULARY[:40], n)) for n in (5, 8, 11, 14, 17, 20) for _ in range(3)]
    texts = {k: " ".join(str(x) for _ in range(6) for x in (rng.choice(phrases), rng.integers(10), "z" * rng.integers(45, 70))) for k in range(60)}
    rows = repeats.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows} == without_repeats(texts)


def test_repeats_leave_only_the_result_on_disk(spark, docs):
    folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")) / "lakesift"
    before = set(folder.glob("*"))
    assert repeats.remove_repeats(docs).count() == len(TEXTS)
    assert [p.name.split("-")[0] for p in set(folder.glob("*")) - before] == ["repeats"]


def test_personal_data(spark):
    text = "a@b.c 1.2.3.4 999.1.1.1 card 4111 1111 1111 1111 +49 (30) 1234-5678 GB82 WEST 1234 5698 7654 32 ssn 123-45-6789"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "1" * 30_000), (4, "")], "doc_id int, text string")
    found = {r.doc_id: [text[s.start : s.end] for s in r.pii_spans] for r in personal_data.find_spans(rows, "text").collect()}
    assert found[2] == found[3] == found[4] == []
    assert found[1] == [
        "a@b.c", "1.2.3.4", "4111 1111 1111 1111", "+49 (30) 1234-5678", "GB82 WEST 1234 5698 7654 32", "123-45-6789",
    ]
    clean = personal_data.redact(rows).where("doc_id = 1").first().text
    assert re.findall(r"\[\w+\]", clean) == ["[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[IBAN]", "[ID_NUMBER]"]


@pytest.mark.parametrize("after", [" 100 EUR", " EUR", " BIC", " 1234 5", " BE68 5390 0754 7034"])
def test_accounts_end_at_their_length(spark, after):
    """The accounts are the usual made-up examples."""
    accounts = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947"]
    rows = spark.createDataFrame([(i, f"{a}{after}") for i, a in enumerate(accounts)], "doc_id int, text string")
    for r in personal_data.find_spans(rows, "text", personal_data.MORE_KINDS).collect():
        assert r.text[r.pii_spans[0].start : r.pii_spans[0].end] == accounts[r.doc_id]


def test_quality_learns_from_all_unlabelled_documents(spark):
    """Documents outside any small sample teach the word view, through their source, what their own words mean."""
    rows = [(i, f"{('good', 'bad')[i % 2]} {prose(5)}", "en", f"s{i % 2}", 10) for i in range(400)]
    # Only 60 of more than 20,000 documents hold the two words asked for.
    rows += [(1000 + i, prose(5), "en", "unknown", 10) for i in range(20_000)]
    rows += [(90_000 + i, f"{('fine', 'poor')[i % 2]} {prose(5)}", "en", f"s{i % 2}", 10) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = docs.where("doc_id < 400").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    scores = {r.doc_id: r.p_text for r in quality.score_quality(docs, labels).where("doc_id >= 90000").collect()}
    assert min(v for k, v in scores.items() if k % 2 == 0) > max(v for k, v in scores.items() if k % 2)


def test_classifiers_on_held_out_labels(spark, data_root):
    tables = str(data_root / "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    scored = toxicity.score_documents(docs, labels.where(~held)).select("doc_id", "rejected")
    good = quality.score_quality(docs, labels.where(~held)).select("doc_id", "keep")
    rows = labels.where(held).join(scored, "doc_id").join(good, "doc_id").collect()
    assert np.mean([r.rejected == bool(r.toxic) for r in rows]) > 0.95
    assert np.mean([r.keep == bool(r.quality) for r in rows]) > 0.9
    assert not toxicity.score_documents(docs, labels.limit(0)).where("rejected").count()
