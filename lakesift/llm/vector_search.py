"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards, and each shard gets a ball tree: every node
knows the centre and the radius of its vectors, which bound the inner
product a query can reach below it. A query leaves out every node whose
bound lies below its k-th best score so far.

Each query first meets its own shard; the k-th score found there is passed
on to its searches of all other shards, which run side by side and start
with a high bar. Results are exact: the bound only skips nodes that can't
hold a better score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesift.llm.tables import read_table, stored

#: Rows of a shard in large tables, and the least that are worth a shard of their own.
SHARD_ROWS = 65536
LEAST_ROWS = 4096
FEW_SHARDS = 32
#: Queries that a task searches at once.
BLOCK_ROWS = 1024
LEAF_ROWS = 512
TOP = 5
#: Scale of the integer components.
SCALE = 256


def quantized(vector: str) -> Column:
    """floor(256 x) of each component, or null if the vector or any component is null or not finite."""
    whole = F.col(vector).cast("array<double>")
    usable = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(whole, lambda x: F.floor(x * SCALE).cast("bigint")))


class BallTree:
    """Rows in tree order; node i holds rows ``begin[i]`` to ``end[i]`` and has children ``left[i]``, ``right[i]``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.order = np.arange(len(ids))
        self.nodes: list[tuple[int, int, int, int]] = []
        centres, radii = [], []
        floats = vectors.astype(np.float64)

        def grow(begin: int, end: int) -> int:
            rows = self.order[begin:end]
            own = floats[rows]
            centre = own.mean(axis=0)
            away = np.linalg.norm(own - centre, axis=1)
            node = len(self.nodes)
            self.nodes.append((begin, end, -1, -1))
            centres.append(centre)
            radii.append(away.max())
            if end - begin > LEAF_ROWS and radii[node] > 0:
                # Halve the rows along the line between two that lie far apart.
                one = own[away.argmax()]
                other = own[np.linalg.norm(own - one, axis=1).argmax()]
                half = (end - begin) // 2
                self.order[begin:end] = rows[np.argpartition(own @ (other - one), half)]
                self.nodes[node] = (begin, end, grow(begin, begin + half), grow(begin + half, end))
            return node

        grow(0, len(ids))
        self.ids, self.vectors, self.floats = ids[self.order], vectors[self.order], floats[self.order]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, bars: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query ids, row ids, scores) of each query's k best rows among those that reach its bar."""
        floats = queries.astype(np.float64)
        reach = floats @ self.centres.T + np.linalg.norm(floats, axis=1)[:, None] * self.radii
        reach += 1 + 1e-9 * np.abs(reach)  # more than any rounding error
        # Floating-point products are much faster, and exact below 2^53.
        exact = np.abs(self.floats).max() * np.abs(floats).max() * floats.shape[1] < 1 << 53
        rows, asked = (self.floats, floats) if exact else (self.vectors, queries)
        bars = bars.copy()
        at, ids, best = (np.zeros(0, np.int64) for _ in range(3))  # the k best so far, by query and rank
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, asking = waiting.pop()
            asking = asking[reach[asking, node] >= bars[asking]]
            if not len(asking):
                continue
            begin, end, left, right = self.nodes[node]
            if left >= 0:
                near = reach[asking, left].sum() > reach[asking, right].sum()
                waiting += ((right, asking), (left, asking)) if near else ((left, asking), (right, asking))
                continue
            scores = asked[asking] @ rows[begin:end].T
            if end - begin > k and (bars[asking] == LOWEST).any():
                # At least k rows other than the query itself reach this score.
                bars[asking] = np.maximum(bars[asking], np.partition(scores, -k - 1, axis=1)[:, -k - 1].astype(np.int64))
            i, j = np.nonzero(scores >= bars[asking][:, None])
            other = self.ids[begin + j] != query_ids[asking[i]]
            i, j = i[other], j[other]
            if not len(i):
                continue
            at, ids = np.concatenate([at, asking[i]]), np.concatenate([ids, self.ids[begin + j]])
            best = np.concatenate([best, scores[i, j].astype(np.int64)])
            order = np.lexsort((ids, -best, at))
            at, ids, best = at[order], ids[order], best[order]
            rank = np.arange(len(at)) - np.searchsorted(at, at)
            last = rank == k - 1
            bars[at[last]] = np.maximum(bars[at[last]], best[last])
            at, ids, best = at[rank < k], ids[rank < k], best[rank < k]
        return query_ids[at], ids, best


LOWEST = -(1 << 62)


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def _searched(rows: DataFrame, queries: DataFrame, n_shards: int, width: int, k: int) -> DataFrame:
    """(query_id, vec_id, score): search of each query in its ``shard`` of the rows, for scores that reach its ``bar``.

    A shard's rows come first, then its queries one after the other, so a task holds one shard at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, tree = None, [], None
        for batch in batches:
            shards, asks = batch.column("shard").to_numpy(), batch.column("bar").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1])) + 1
            for begin, end in pairwise([0, *cuts.tolist(), len(shards)]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                own = part.column("id").to_numpy(), _matrix(part.column("v"), width)
                if shards[begin] != shard:
                    shard, waiting, tree = shards[begin], [], None
                if not asks[begin]:
                    waiting.append(own)
                    continue
                if waiting:
                    ids, vectors = zip(*waiting, strict=True)
                    tree, waiting = BallTree(np.concatenate(ids), np.concatenate(vectors)), []
                bars = part.column("bar").to_numpy()
                for i in range(0, len(bars) if tree else 0, BLOCK_ROWS):
                    block = slice(i, i + BLOCK_ROWS)
                    found = tree.search(own[0][block], own[1][block], bars[block], k)
                    yield pa.record_batch([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    nothing = F.lit(None).cast("bigint").alias("bar")
    both = rows.select("shard", nothing, "id", "v").unionByName(queries.select("shard", "bar", "id", "v"))
    dealt = both.repartitionById(n_shards, F.col("shard").cast("int")).sortWithinPartitions("shard", F.col("bar").isNotNull())
    return dealt.mapInArrow(run, "query_id long, vec_id long, score long")


def top_matches(rows: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product for each query row.

    Components count as floor(256 x); ties go to the smaller id, and a row
    is no match of itself. Vectors that are null or hold a null or
    non-finite component take no part; a shorter vector counts as filled up
    with zeros. Fewer than k other rows give as many results. Rows with a
    null id take no part; of rows that repeat an id, the largest vector
    stands for all.
    """
    own = rows.select(F.col(id_col).cast("bigint").alias("id"), quantized(vector_col).alias("v"), is_query.alias("q"))
    own = own.where("id IS NOT NULL AND v IS NOT NULL").groupBy("id").agg(F.max("v").alias("v"), F.first("q").alias("q"))
    own = stored(own, "vectors")
    total, width = own.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    # Small tables are cut finer, so that all cores have a shard.
    n_shards = max(-(-total // SHARD_ROWS), min(-(-total // LEAST_ROWS), FEW_SHARDS), 1)
    own = own.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)))
    queries = own.where("q")
    search = partial(_searched, own, n_shards=n_shards, width=max(width or 0, 1), k=k)
    first = stored(search(queries.withColumn("bar", F.lit(LOWEST))), "first-matches")
    # Only a full list of k has a k-th score that others must reach.
    bars = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("bar"))
    # Merged, since one side or the other would be sent whole to every executor while its files are small.
    known = queries.hint("merge").join(bars, "id", "left").withColumn("bar", F.coalesce("bar", F.lit(LOWEST)))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.lit(n_shards - 1).cast("bigint")), lambda s: s != F.col("shard"))
    found = first.unionByName(search(known.withColumn("shard", F.explode(others))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = read_table(spark, tables_dir, "embeddings")
    return top_matches(rows, "vec_id", "embedding", F.col("vec_id") % 50 == 0)
