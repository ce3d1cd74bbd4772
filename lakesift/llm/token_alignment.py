"""Alignment of two tokenizers' tokens over a corpus, and how usual each document's alignment is.

Both tokenizers cut the same bytes. Where tokens of both end at the same
byte, the tokens since the last such place form a group; two tokens whose
bytes overlap are linked. How many documents hold an id pair linked says
how usual it is that one token stands for the other.

The counts come from an inverted index. Each task puts its documents into
blocks, and for every id pair of a block writes a compressed bitmap of the
documents that hold it: a list of 16-bit document numbers, or one bit per
document where that is shorter. Further bitmaps, the multiplicity planes,
hold the binary digits of how many more links than one a document has. A
block's bitmap is the union over its texts, blocks share no documents, and
so the pair's documents are the sum of the bits set. A pair has one such row per block,
however frequent it is, which leaves no hot keys. The counts then return
to the blocks, where the same bitmaps say which documents they belong to.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lakesift.llm.tables import read_table, stored

BYTE_TOKENS = "byte_bpe_50k"
PIECE_TOKENS = "piece_bpe_32k.model"
#: How the byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts longer than this go to the slower byte-level encoder, which takes white space of any length.
LONG_TEXT = 100_000
#: Characters tokenized together, and links and documents after which a block is closed.
SLICE_CHARS = 1_000_000
BLOCK_LINKS = 2_000_000
BLOCK_DOCS = 1 << 16

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
SCORES = ("n_best", "count_sum")
ARROW_TYPES = {
    **dict.fromkeys(("block", *COUNTS), pa.int64()),
    **dict.fromkeys(("slot", "a", "b", "plane", "documents"), pa.int32()),
    "groups_sha256": pa.string(),
    "bitmap": pa.binary(),
}


class Tokenizers:
    """The two tokenizers, and the bytes of their tokens."""

    def __init__(self, folder: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tiktoken

        self.path = os.path.join(folder, BYTE_TOKENS)
        with open(f"{self.path}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.short = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENS))
        self.a_bytes = sorted(ranks, key=ranks.get)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in own]) for own in (self.a_bytes, self.b_bytes))
        # Ids as they stand in a group's text: A and B ids within a group, then the last A and B ids of one.
        self.marked = [f"{i}{mark}" for own, mark in self._marks() for i in range(len(own))]
        self.shifts = np.cumsum([0, *(len(own) for own, _ in self._marks())])[:4]

    @cached_property
    def long(self):
        """The encoder for long texts, loaded when the first one comes."""
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_file(f"{self.path}.json")
        encoder.encode_special_tokens = True
        return encoder

    def _marks(self) -> tuple[tuple[list[bytes], str], ...]:
        return (self.a_bytes, ","), (self.b_bytes, ","), (self.a_bytes, "|"), (self.b_bytes, ";")

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none for empty texts and those that a tokenizer doesn't keep byte for byte."""
        if not text:
            return [], []
        spaced = f" {text}"
        if len(text) > LONG_TEXT:
            a = self.long.encode(spaced, add_special_tokens=False).ids
        else:
            a = self.short.encode_ordinary(spaced)
        b, data = self.pieces.encode(text), spaced.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return [], []
        return a, b


@dataclass
class Aligned:
    """The alignment of several texts, in arrays over all their tokens in a row."""

    counts: np.ndarray
    groups: list[str]
    links: np.ndarray
    owners: np.ndarray


def align(texts: list[str | None], tokenizers: Tokenizers) -> Aligned:
    """Counts and groups of each text; for each link its pair (A id, then B id, in 24 bits each) and its text."""
    encoded = [tokenizers.encode(t) for t in texts]
    n_a, n_b = (np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1))
    a, b = (np.fromiter(chain.from_iterable(e[side] for e in encoded), np.int64) for side in (0, 1))
    ends_a, ends_b = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
    size = int(ends_a[-1]) + 1 if len(a) else 1
    is_a, is_b = np.zeros(size, bool), np.zeros(size, bool)
    is_a[ends_a], is_b[ends_b] = True, True
    # Between two neighbouring ends lies one token of each side, and each overlap is one such stretch.
    cuts = np.flatnonzero(is_a | is_b)
    of_a, of_b = (np.cumsum(own[cuts]) - own[cuts] for own in (is_a, is_b))
    links = (a[of_a] << 24) | b[of_b]
    owners = np.repeat(np.arange(len(texts)), n_a)[of_a]
    last_a, last_b = is_b[ends_a], is_a[ends_b]
    owner_of_group = np.repeat(np.arange(len(texts)), n_a)[last_a]
    counts = np.stack([n_a, n_b, *(np.bincount(o, minlength=len(texts)) for o in (owner_of_group, owners))], axis=1)

    # The ids in writing order: those of a group's A tokens, then those of its B tokens.
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    before_a = np.append(0, np.flatnonzero(last_b) + 1)[group_a]
    before_b = (np.flatnonzero(last_a) + 1)[group_b]
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + before_a] = a + tokenizers.shifts[2 * last_a]
    written[np.arange(len(b)) + before_b] = b + tokenizers.shifts[2 * last_b + 1]
    marked, at = tokenizers.marked, np.cumsum(np.append(0, n_a + n_b)).tolist()
    groups = ["".join(map(marked.__getitem__, written[i:j].tolist()))[:-1] for i, j in zip(at[:-1], at[1:], strict=True)]
    return Aligned(counts, groups, links, owners)


def encode_bitmap(slots: np.ndarray, size: int) -> bytes:
    """A set of rising numbers below ``size``: 16 bits for each of them, or one bit for each possible one."""
    if 2 * len(slots) <= -(-size // 8):
        return slots.astype("<u2").tobytes()
    bits = np.zeros(size, bool)
    bits[slots] = True
    return np.packbits(bits).tobytes()


def decode_bitmap(data: bytes, members: int) -> np.ndarray:
    """The numbers of a set with so many members."""
    if len(data) == 2 * members:
        return np.frombuffer(data, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8)))


@dataclass
class Block:
    """Documents whose links are indexed together."""

    number: int
    size: int = 0
    links: int = 0
    parts: list[np.ndarray] = field(default_factory=list)

    def add(self, aligned: Aligned) -> None:
        self.parts.append((aligned.links << 16) | (aligned.owners + self.size))
        self.size += len(aligned.groups)
        self.links += len(aligned.links)

    def postings(self) -> Iterator[dict]:
        """Columns of the postings, plane by plane; plane 0 has all documents that hold a pair."""
        held, times = np.unique(np.concatenate(self.parts), return_counts=True)
        digits = int(times.max(initial=1) - 1).bit_length()
        for plane, members in enumerate([times > 0, *((times - 1 >> k) & 1 > 0 for k in range(digits))]):
            chosen = held[members]
            pairs, starts, sizes = np.unique(chosen >> 16, return_index=True, return_counts=True)
            slots = chosen & 0xFFFF
            spans = zip(starts.tolist(), sizes.tolist(), strict=True)
            yield {
                "a": pairs >> 24,
                "b": pairs & 0xFFFFFF,
                "plane": np.full(len(pairs), plane),
                "documents": sizes,
                "bitmap": [encode_bitmap(slots[i : i + n], self.size) for i, n in spans],
            }


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of bounded text length; a longer text is a part of its own."""
    start = size = 0
    for i, text in enumerate(batch.column(1)):
        length = len(text.as_py() or "")
        if i > start and size + length > SLICE_CHARS:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if batch.num_rows:
        yield batch.slice(start)


def build_index(docs: DataFrame, id_col: str, text_col: str, folder: str) -> DataFrame:
    """Two kinds of rows, each with its ``block``: documents in the order of their numbers there (``slot``), and postings."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["id"], *from_arrow_schema(pa.schema(list(ARROW_TYPES.items())))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(folder)
        block = Block(TaskContext.get().partitionId() << 32)
        kinds = None

        def made(rows: int, columns: dict) -> pa.RecordBatch:
            columns["block"] = np.full(rows, block.number)
            arrays = [pa.array(columns[n], t) if n in columns else pa.nulls(rows, t) for n, t in kinds.items()]
            return pa.record_batch(arrays, list(kinds))

        for batch in batches:
            kinds = kinds or {"id": batch.schema.field(0).type} | ARROW_TYPES
            for part in _slices(batch):
                if block.links >= BLOCK_LINKS or block.size + part.num_rows > BLOCK_DOCS:
                    yield from (made(len(p["a"]), p) for p in block.postings())
                    block = Block(block.number + 1)
                aligned = align(part.column(1).to_pylist(), tokenizers)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in aligned.groups]
                own = dict(zip(COUNTS, aligned.counts.T, strict=True)) | {"groups_sha256": digests, "id": part.column(0)}
                yield made(part.num_rows, own | {"slot": np.arange(part.num_rows) + block.size})
                block.add(aligned)
        if block.parts:
            yield from (made(len(p["a"]), p) for p in block.postings())

    return rows.mapInArrow(run, schema)


def _return_counts(block: pa.Table) -> pa.Table:
    """A block's documents with what its postings say about them."""
    documents = block.filter(block["slot"].is_valid())
    scores = np.zeros((len(documents), 2), np.int64)
    postings = block.filter(block["slot"].is_null()).select(["bitmap", "documents", "plane", "holding", "best"])
    for bitmap, members, plane, holding, best in zip(*(c.to_pylist() for c in postings.columns), strict=True):
        scores[decode_bitmap(bitmap, members)] += np.array([best, holding]) << max(plane - 1, 0)
    for name, column in zip(SCORES, scores[documents["slot"].to_numpy()].T, strict=True):
        documents = documents.append_column(name, pa.array(column))
    return documents.select(["id", *COUNTS, *SCORES, "groups_sha256"])


def score_alignments(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of both tokenizers in ``folder`` align in each document, and how usual that is.

    n_a, n_b, n_groups and n_links count tokens, groups and links; n_best
    counts the links whose pair is in as many documents as any pair with
    the same A id; count_sum adds up the pairs' documents over all links;
    groups_sha256 is a digest of the groups (see ``aligned_groups``). Null and empty
    texts, and those that a tokenizer doesn't keep byte for byte, have no
    tokens: zeros and an empty digest. Each row counts as a document, repeated ones too.
    """
    index = stored(build_index(docs, id_col, text_col, folder), "token-alignment")
    postings = index.where("slot IS NULL").select("block", "a", "b", "plane", "documents", "bitmap")
    pairs = postings.where("plane = 0").groupBy("a", "b").agg(F.sum("documents").alias("holding"))
    best = F.col("holding") == F.max("holding").over(Window.partitionBy("a"))
    pairs = stored(pairs.withColumn("best", best.cast("int")), "pair-documents")
    rows = index.where("slot IS NOT NULL").select("id", "block", "slot", *COUNTS, "groups_sha256")
    rows = rows.unionByName(postings.join(pairs, ["a", "b"]).drop("a", "b"), allowMissingColumns=True)
    schema = StructType([index.schema["id"]])
    for name in (*COUNTS, *SCORES):
        schema = schema.add(name, "long")
    scored = rows.groupBy("block").applyInArrow(_return_counts, schema.add("groups_sha256", "string"))
    return scored.withColumnRenamed("id", id_col)


def aligned_groups(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, groups): the ids of each group, as in ``a1,a2|b1;a3|b2,b3``; documents without tokens have an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(folder)
        for batch in batches:
            for part in _slices(batch):
                groups = align(part.column(1).to_pylist(), tokenizers).groups
                yield pa.record_batch([part.column(0), pa.array(groups, pa.string())], [id_col, "groups"])

    rows = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, StructType([rows.schema[0]]).add("groups", "string"))


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of every document; the vocabulary files lie in ``tokenizer_dir``, by default TOKENIZER_DIR."""
    return score_alignments(read_table(spark, tables_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
