"""Language identification: held-out accuracy, mixed texts, scripts, and the best path against brute force.

All sentences are made up for the tests.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from lakesift.llm.languages import best_paths, detect_languages, document_languages, fit_model
from lakesift.llm.tables import read_table

SENTENCES = {
    "en": "the house on the hill was built by a farmer who liked to watch the rivers and the woods in the morning",
    "de": "das haus auf dem hügel wurde von einem bauern gebaut der morgens gerne die flüsse und die wälder ansah",
    "ru": "дом на холме построил крестьянин который любил утром смотреть на реки и леса",
    "el": "το σπίτι στον λόφο χτίστηκε από έναν αγρότη που του άρεσε να βλέπει τα ποτάμια",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, lang, text) for i, (lang, text) in enumerate(SENTENCES.items())]
    return fit_model(spark.createDataFrame([*rows, (9, None, "x"), (8, "en", None)], "id int, l string, t string"), "l", "t", "id")


def test_accuracy_on_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).join(read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    known = found.where("held_out AND lang IS NOT NULL").toPandas()
    assert len(known) > 100
    assert (known["lang"] == known["lang_pred"]).mean() >= 0.99
    assert known["score"].between(0, 1).all()


def test_spans_of_mixed_and_odd_texts(spark, model):
    en, de, ru = (SENTENCES[k] for k in ("en", "de", "ru"))
    texts = {1: f"{en}. {de}! {en}", 2: f"{ru} house {ru}", 3: None, 4: "", 5: "12 + 3 = 15 ...", 6: "漢字", 7: f"{de.upper()} {de}", 8: ru * 500}
    rows = [(k, v, "zz") for k, v in [*texts.items(), (7, texts[7])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    found = detect_languages(docs.repartition(2), model).collect()
    assert len(found) == 9
    by_id = {r.doc_id: r for r in found}
    spans = [(s.lang, s.words) for s in by_id[1].spans]
    assert [lang for lang, _ in spans] == ["en", "de", "en"] and by_id[1].lang_pred == "en"
    assert all(abs(n - len(t.split())) <= 2 for (_, n), t in zip(spans, (en, de, en), strict=True))
    assert [by_id[k].lang_pred for k in (2, 7, 8)] == ["ru", "de", "ru"]
    assert all((by_id[k].lang_pred, by_id[k].score, by_id[k].spans) == ("und", 0.0, []) for k in (3, 4, 5))
    assert by_id[6].lang_pred in SENTENCES
    assert detect_languages(docs.limit(0), model).count() == 0


def test_no_labelled_texts(spark):
    docs = spark.createDataFrame([(1, None, "some words")], "doc_id int, lang string, text string")
    row = detect_languages(docs, fit_model(docs, "lang", "text", "doc_id")).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)


def test_best_paths_equal_brute_force():
    rng = np.random.default_rng(2)
    sizes = rng.integers(0, 7, 40)
    scores = rng.normal(0, 3, (sizes.sum(), 3))
    path, at = best_paths(scores, sizes, switch=2.0), 0
    for size in sizes:
        own = scores[at : at + size]

        def value(states, own=own):
            return sum(own[i, s] for i, s in enumerate(states)) - 2.0 * sum(a != b for a, b in zip(states, states[1:], strict=False))

        assert value(path[at : at + size]) == pytest.approx(max(map(value, product(range(3), repeat=size))))
        at += size
