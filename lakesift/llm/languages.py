"""Languages of documents, and of the spans of those that mix several.

Every word gets a score in each language: how likely its letter groups are
there, learned from labelled texts. The word's script narrows the choice to
languages that use it. A Viterbi pass over the words then finds the best
sequence of languages, in which every change costs a fixed penalty, so a
span of another language is told from a stray foreign word. A document's
language is the one that holds most of its letters.

The model is a table of fixed size for each language. It is fitted on a
bounded number of labelled texts per language, which Spark counts; scoring
is one pass over all documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesift.llm.tables import read_table, stored

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: First code points of script ranges; each ends where the next begins.
SCRIPT_STARTS = {
    0x0000: "latin",
    0x0370: "greek",
    0x0400: "cyrillic",
    0x0530: "armenian",
    0x0590: "hebrew",
    0x0600: "arabic",
    0x0900: "indic",
    0x0E00: "thai and lao",
    0x0F00: "tibetan",
    0x1000: "burmese",
    0x10A0: "georgian",
    0x1100: "hangul",
    0x1200: "ethiopic",
    0x1780: "khmer",
    0x1E00: "latin",
    0x1F00: "greek",
    0x2000: "other",
    0x3040: "kana",
    0x3100: "han",
    0xAC00: "hangul",
    0xD7B0: "other",
    0xF900: "han",
    0xFB00: "other",
    0x20000: "han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
_STARTS = np.array(list(SCRIPT_STARTS))
_SCRIPT_OF_RANGE = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()])

#: Bytes of the letter groups, and the table rows they are hashed to.
GROUP_SIZES = (2, 3, 4, 5)
GROUPS = 1 << 16
#: Most labelled texts of a language that the model is fitted on.
TRAINING_ROWS = 2_000
#: A language is a candidate in a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
#: Cost of changing the language between two words, as a difference of their scores.
SWITCH = 12.0
#: Rows whose words are scored together.
ROWS = 2048
NO_LANGUAGE = "und"


def _letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, table row) of every letter group; a mark before and after each word belongs to its groups."""
    data = np.frombuffer(("\n" + "\n".join(words) + "\n").encode(), np.uint8)
    marks = np.cumsum(data == 10)
    owners, rows = [], []
    for size in GROUP_SIZES:
        count = len(data) - size + 1
        if count <= 0:
            continue
        codes = np.zeros(count, np.uint64)
        for i in range(size):
            codes = (codes << np.uint64(8)) | data[i : i + count]
        # Marks may only stand at the ends of a group.
        inside = marks[size - 2 : size - 2 + count] == marks[:count]
        codes = (codes[inside] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        owners.append(marks[:count][inside] - 1)
        rows.append((codes >> np.uint64(48)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(rows)


def _scripts(words: list[str]) -> np.ndarray:
    return _SCRIPT_OF_RANGE[np.searchsorted(_STARTS, [ord(w[0]) for w in words], "right") - 1]


def _distinct_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(words of each text, number of each word in turn, the distinct words); case is ignored."""
    found = [WORD.findall(text.lower()) if text else [] for text in texts]
    coded = pa.array([w for own in found for w in own], pa.large_string()).dictionary_encode()
    return np.array([len(own) for own in found]), coded.indices.to_numpy(), coded.dictionary.to_pylist()


@dataclass
class Model:
    """Languages in order, the score of each letter group in them, and the scripts each one uses."""

    languages: list[str]
    groups: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row for each word with its log likelihood in every language, compared with the best one."""
        owners, rows = _letter_groups(words)
        scores = np.stack([np.bincount(owners, column[rows], len(words)) for column in self.groups.T], axis=1)
        # Groups overlap, each byte lies in one of every size and place.
        scores /= len(GROUP_SIZES)
        candidates = self.scripts[_scripts(words)]
        scores[~candidates & candidates.any(axis=1, keepdims=True)] = -np.inf
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -2 * SWITCH)


def best_paths(scores: np.ndarray, sizes: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language number of every word on the best path through its text.

    ``scores`` has the words of all texts in a row, ``sizes`` their number
    in each. The texts advance together, word by word. Ties go to staying
    in a language, then to the first language.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    total = np.zeros((len(sizes), scores.shape[1]))
    came_from = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step, n in enumerate(alive.tolist()):
        before = total[:n]
        best = before.argmax(axis=1)
        changed = before[np.arange(n), best][:, None] - switch
        came_from[starts[:n] + step] = np.where(changed > before, best[:, None], own)
        total[:n] = np.maximum(before, changed) + scores[starts[:n] + step]
    path = np.empty(len(scores), np.int64)
    state = total.argmax(axis=1)
    for step in range(len(alive) - 1, -1, -1):
        at = starts[: alive[step]] + step
        path[at] = state[: alive[step]]
        state[: alive[step]] = came_from[at, path[at]]
    return path


def fit_model(texts: DataFrame, lang_col: str, text_col: str, id_col: str, most: int = TRAINING_ROWS) -> Model:
    """Learn every language of ``lang_col`` from at most ``most`` of its texts, those whose ids have the smallest hashes.

    Rows without language, text or id are left out.
    """
    known = texts.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = stored(known.select("id", "lang").withColumn("place", place).where(F.col("place") <= most), "language-samples")
    sample = known.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                _, numbers, words = _distinct_words([text])
                total = totals.setdefault(lang, np.zeros(GROUPS + len(SCRIPTS), np.int64))
                if words:
                    times = np.bincount(numbers, minlength=len(words))
                    owners, rows = _letter_groups(words)
                    total[:GROUPS] += np.bincount(rows, times[owners], GROUPS).astype(np.int64)
                    letters = times * [len(w) for w in words]
                    total[GROUPS:] += np.bincount(_scripts(words), letters, len(SCRIPTS)).astype(np.int64)
        for lang, total in totals.items():
            rows = np.flatnonzero(total)
            # A text without letters still makes its language known.
            rows = rows if len(rows) else np.array([0])
            yield pa.record_batch([pa.array([lang] * len(rows)), pa.array(rows), pa.array(total[rows])], ["lang", "row", "count"])

    counted = sample.mapInArrow(count, "lang string, row bigint, count bigint").groupBy("lang", "row").agg(F.sum("count").alias("count"))
    table = counted.toPandas()
    languages = sorted(table["lang"].unique())
    totals = np.zeros((GROUPS + len(SCRIPTS), len(languages)))
    totals[table["row"], np.searchsorted(languages, table["lang"].to_numpy(str)) if languages else []] = table["count"]
    groups, scripts = totals[:GROUPS] + 0.5, totals[GROUPS:]
    used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    return Model(languages, np.log(groups / groups.sum(axis=0)).astype(np.float32), used)


def _labelled(texts: list[str | None], model: Model) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its words' languages, letters and certainties of all languages."""
    sizes, numbers, words = _distinct_words(texts)
    ends = np.cumsum(sizes)
    if words:
        scores = model.word_scores(words)
        sure = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        letters = np.array([len(w) for w in words])
        path = best_paths(scores[numbers], sizes)
    for i, j in zip(ends - sizes, ends, strict=True):
        yield (path[i:j], letters[numbers[i:j]], sure[numbers[i:j]]) if j > i else (np.zeros(0, int),) * 3


def detect_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score, spans) for every row of ``docs``.

    ``spans`` lists first word, number of words and language of each stretch
    in one language; words are runs of letters. ``lang_pred`` is the language of most
    letters (ties: the first by name) and ``score`` how certain its words are on average, each weighted by
    its letters, in that language. Texts that are null or have no letter, and all texts if
    no language was learned, are ``und`` with score 0. Repeated rows give repeated results.
    """

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts = part.column(1).to_pylist() if model.languages else [None] * part.num_rows
                rows = []
                for path, letters, sure in _labelled(texts, model):
                    if not len(path):
                        rows.append((NO_LANGUAGE, 0.0, []))
                        continue
                    best = int(np.bincount(path, letters).argmax())
                    cuts = np.flatnonzero(np.diff(path, prepend=-1))
                    spans = zip(cuts.tolist(), np.diff(cuts, append=len(path)).tolist(), path[cuts].tolist(), strict=True)
                    spans = [{"start": i, "words": n, "lang": model.languages[k]} for i, n, k in spans]
                    score = min(float(letters @ sure[:, best] / letters.sum()), 1.0)
                    rows.append((model.languages[best], score, spans))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch([part.column(0), *columns], [id_col, "lang_pred", "score", "spans"])

    span = pa.struct([("start", pa.int64()), ("words", pa.int64()), ("lang", pa.string())])
    kinds = [pa.string(), pa.float64(), pa.list_(span)]
    rows = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("_text"))
    result = "lang_pred string, score double, spans array<struct<start: bigint, words: bigint, lang: string>>"
    return rows.mapInArrow(detect, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {result}")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, chosen by id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = detect_languages(docs, fit_model(docs.where(~held_out), "lang", "text", "doc_id"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
