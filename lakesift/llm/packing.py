"""Packing tokenized examples into fixed-length training sequences.

Every sequence has simultaneous limits on its tokens, its segments (pieces
of examples) and its loss-bearing tokens (those the model is trained to
predict; for instruction data, the response without the prompt). This is
vector bin packing, done by the dot-product heuristic: of the pieces that
still fit, the open sequence takes the one whose demands have the largest
dot product with what the sequence has left, so that demand and supply stay
in proportion. When nothing fits, the rest of the sequence is filled with
the head of a larger piece, whose tail goes back to the waiting ones.

Each task packs the rows of its own partition, a bounded window of waiting
tokens at a time, so nothing is shuffled and memory does not grow with the
partition. Only the last sequence of a task can be left with much padding.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.llm.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Appended to every example.
END_ID = 1
MAX_TOKENS = 2048
MAX_SEGMENTS = 64
#: Waiting tokens a task packs at a time.
WINDOW_TOKENS = 1 << 20
#: Words whose ids a task remembers, and their greatest length.
KNOWN_WORDS = 1_000_000
KNOWN_LENGTH = 48
#: Marks the last token of a word in the vocabulary.
WORD_END = "</w>"
#: New words of letters that are encoded as one text.
WORDS_TOGETHER = 256
#: A word of ASCII letters and the marks after it, which the vocabulary's split rule always parts.
#: Apostrophes are left out, since that rule joins some to the letters that follow.
MARKED_WORD = re.compile(r"([A-Za-z]+)[!-&(-/:-@\[-`{-~]*$")

RESULT = (
    "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, loss_tokens bigint"
)


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit integers.

    The vocabulary never joins tokens across white space, so a text's ids
    are those of its words in a row, and each frequent word is encoded once.
    """

    def __init__(self, tokenizer_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[ends] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null texts have none."""
        spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        split = pc.split_pattern(spaced, " ")
        words = split.flatten().dictionary_encode()
        found = pa.array(self._known(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        # The ids of all words now lie in a row; a text's begin where its first word's do.
        at = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)[split.offsets.to_numpy()]
        data = memoryview(found.buffers()[2] or b"")
        return [bytes(data[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)]

    def _encode_letters(self, words: list[str]) -> None:
        """Encode words of letters as a few texts, which is faster, and part the ids where words end.

        Every word ends at least once; one that the normalization splits does
        so more often, and then its whole text is left to be encoded word by word.
        """
        parts = [words[i : i + WORDS_TOGETHER] for i in range(0, len(words), WORDS_TOGETHER)]
        encodings = self.tokenizer.encode_batch_fast([" ".join(p) for p in parts], add_special_tokens=False)
        for part, encoding in zip(parts, encodings, strict=True):
            ids = np.array(encoding.ids, "<u4")
            cuts = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(cuts) == len(part):
                data = ids.tobytes()
                self.update(zip(part, [data[i:j] for i, j in zip([0, *cuts], cuts, strict=False)], strict=True))

    def _known(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self]
        if new:
            parted = [(w, m[1].lower(), w[m.end(1) :]) if (m := MARKED_WORD.match(w)) else (w, w, "") for w in new]
            base = [w for w in {part for _, *parts in parted for part in parts} if w not in self]
            self._encode_letters([w for w in base if w.isalpha()])
            rest = [w for w in base if w not in self]
            encodings = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
            self.update(zip(rest, [np.array(e.ids, "<u4").tobytes() for e in encodings], strict=True))
            self.update([(w, self[head] + self[tail] if tail else self[head]) for w, head, tail in parted if w != head])
        out = list(map(self.__getitem__, words))
        for word in {w for w in new if len(w) > KNOWN_LENGTH}:
            for part in (word, *MARKED_WORD.findall(word.lower())):
                self.pop(part, None)
        if len(self) > KNOWN_WORDS:
            self.clear()
        return out


@dataclass(slots=True)
class Piece:
    """Tokens ``start`` to ``end`` of example ``row``; those from ``loss_from`` on bear loss."""

    row: int
    start: int
    end: int
    loss_from: int

    def demand(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, self.end - max(self.start, min(self.loss_from, self.end))


class Waiting:
    """Pieces by what they demand, so that choosing one takes no longer when many are alike."""

    def __init__(self) -> None:
        self.count = 0
        self.groups: dict[tuple[int, int, int], int] = {}
        self.members: list[list[Piece]] = []
        self.demands = np.zeros((256, 3), np.int64)
        self.filled = np.zeros(256, bool)

    def add(self, piece: Piece) -> None:
        group = self.groups.setdefault(piece.demand(), len(self.members))
        if group == len(self.members):
            self.members.append([])
            if group == len(self.filled):
                self.demands, self.filled = (np.concatenate([a, np.zeros_like(a)]) for a in (self.demands, self.filled))
            self.demands[group] = piece.demand()
        self.members[group].append(piece)
        self.filled[group] = True
        self.count += 1

    def take(self, room: np.ndarray, weights: np.ndarray) -> Piece | None:
        """Remove and return the piece that fits into ``room`` and has the largest dot product with ``weights``."""
        fits = self.filled & (self.demands <= room).all(axis=1)
        best = int(np.where(fits, self.demands @ weights, -1.0).argmax())
        if not fits[best]:
            return None
        self.count -= 1
        piece = self.members[best].pop()
        self.filled[best] = bool(self.members[best])
        return piece


def pack(pieces: list[Piece], limits: tuple[int, int, int], last: bool = True) -> tuple[list[list[Piece]], list[Piece]]:
    """(sequences, waiting): sequences of pieces that keep all limits.

    A piece is cut only where it exceeds a limit by itself or fills up a
    sequence. Unless ``last``, the pieces of a sequence that could not be
    filled are returned as waiting instead.
    """
    room_at_first = np.array(limits, np.int64)
    weights = 1.0 / room_at_first**2
    done: list[list[Piece]] = []
    waiting = Waiting()
    for piece in pieces:
        while any(d > m for d, m in zip(piece.demand(), limits, strict=True)):
            head, piece = _cut(piece, *limits[::2])
            done.append([head])
        waiting.add(piece)
    while waiting.count:
        room, chosen = room_at_first.copy(), []
        while room.all() and (piece := waiting.take(room, room * weights)):
            chosen.append(piece)
            room -= piece.demand()
        if room.all() and waiting.count:
            head, tail = _cut(waiting.take(room_at_first, np.array([1.0, 0, 0])), int(room[0]), int(room[2]))
            chosen.append(head)
            waiting.add(tail)
        elif room[0] and not waiting.count and not last:
            return done, chosen
        done.append(chosen)
    return done, []


def _cut(piece: Piece, tokens: int, loss: int) -> tuple[Piece, Piece]:
    """The longest head within both limits, and the rest; both limits are at least 1."""
    at = min(piece.start + tokens, max(piece.start, piece.loss_from) + loss)
    return Piece(piece.row, piece.start, at, piece.loss_from), Piece(piece.row, at, piece.end, piece.loss_from)


def pack_examples(
    rows: DataFrame,
    id_col: str,
    text_col: str,
    tokenizer_path: str,
    prompt_col: str | None = None,
    limits: tuple[int, int, int] = (MAX_TOKENS, MAX_SEGMENTS, MAX_TOKENS),
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: where it comes from and where it lies.

    ``limits`` are the most tokens, segments and loss-bearing tokens of a
    sequence, each at least 1. An example is the ids of its prompt (if
    ``prompt_col`` is given), those of its text, and the end id; null texts
    count as empty, so every row has at least one token. Each token lies in
    exactly one piece. ``with_ids`` adds the ids themselves.

    ``sequence_id`` is unique over all tasks. Repeated rows are packed as
    often as they occur.
    """
    source = rows.select(
        F.col(id_col).alias(id_col),
        F.col(text_col).alias("_text"),
        (F.col(prompt_col) if prompt_col else F.lit(None).cast("string")).alias("_prompt"),
    )
    kind = source.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, {RESULT}" + ", ids array<bigint>" * with_ids
    names = [id_col, *(x.split()[0] for x in RESULT.split(", ")), *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        end = np.array([END_ID], "<u4").tobytes()
        keys: list = []
        ids: list[bytes] = []
        pieces: list[Piece] = []

        def placed(last: bool) -> pa.RecordBatch:
            nonlocal sequence, keys, ids, pieces
            done, waiting = pack(pieces, limits, last)
            columns: list[list] = [[] for _ in names]
            for members in done:
                offset = 0
                for p in members:
                    own = ids[p.row][4 * p.start : 4 * p.end]
                    length, _, loss = p.demand()
                    row = [keys[p.row], p.start, length, zlib.crc32(own), len(ids[p.row]) // 4, sequence, offset, loss]
                    for column, value in zip(columns, row + [np.frombuffer(own, "<u4")] * with_ids, strict=True):
                        column.append(value)
                    offset += length
                sequence += 1
            used = sorted({p.row for p in waiting})
            at = {row: i for i, row in enumerate(used)}
            keys, ids = [keys[r] for r in used], [ids[r] for r in used]
            pieces = [Piece(at[p.row], p.start, p.end, p.loss_from) for p in waiting]
            types = [key_type, *[pa.int64()] * 7, *[pa.list_(pa.int64())] * with_ids]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        size = 0
        key_type = pa.int64()
        for batch in batches:
            key_type = batch.column(0).type
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                prompts = word_ids.encode(part.column(2)) if prompt_col else [b""] * part.num_rows
                texts = word_ids.encode(part.column(1))
                for key, prompt, text in zip(part.column(0).to_pylist(), prompts, texts, strict=True):
                    keys.append(key)
                    ids.append(prompt + text + end)
                    pieces.append(Piece(len(ids) - 1, 0, len(ids[-1]) // 4, len(prompt) // 4))
                    size += len(ids[-1]) // 4
                if size >= WINDOW_TOKENS:
                    yield placed(last=False)
                    size = 0
        if pieces:
            yield placed(last=True)

    return source.mapInArrow(run, schema)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents packed as plain text: every token bears loss, and sequences may hold any number of them.

    The vocabulary file lies in ``tokenizer_dir``, by default the folder
    that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    limits = (MAX_TOKENS, MAX_TOKENS, MAX_TOKENS)
    return pack_examples(docs, "doc_id", "text", os.path.join(folder, TOKENIZER_FILE), limits=limits)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2,048 tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
