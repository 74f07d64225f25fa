"""Approximate nearest neighbours by cosine, over projections in kd-trees.

Vectors are scaled to length 1, so the nearest by cosine are the nearest by distance.
Gaussian projections to a few dimensions keep distances in distribution: the squared
projected distance over the squared true one follows a chi-square law.  Each block of
vectors keeps its projections in a kd-tree.  A query visits the tree's leaves in
the order of their projected distance and computes true cosines there; it stops when
the next leaf is so far that a vector nearer than the k-th found would lie before it
with probability ``confidence``.

Blocks are independent: every block answers every block of queries, and a query's best
over all blocks are merged by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF = 256


def chi_square_cdf(x: np.ndarray, dims: int) -> np.ndarray:
    """Chi-square distribution function for an even number of degrees of freedom."""
    half = np.minimum(x, 1400.0) / 2
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(dims // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf: halves by the median of the widest dimension."""
    stack, leaves = [np.arange(len(points))], []
    while stack:
        rows = stack.pop()
        if rows.size <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        widest = np.argmax(own.max(axis=0) - own.min(axis=0))
        halves = np.argpartition(own[:, widest], rows.size // 2)
        stack += [rows[halves[: rows.size // 2]], rows[halves[rows.size // 2 :]]]
    return leaves


class ProjectedIndex:
    """Vectors in the order of the kd-tree leaves that hold their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, dims: int = 8, seed: int = 5):
        self.dims, self.directions = dims, np.random.default_rng(seed).normal(size=(vectors.shape[1], dims))
        length = np.linalg.norm(vectors, axis=1)
        points = vectors / length[:, None] @ self.directions
        leaves = kd_leaves(points)
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]
        self.unit = self.vectors / self.length[:, None]
        self.ends = np.cumsum([r.size for r in leaves])
        self.starts = self.ends - [r.size for r in leaves]
        self.low = np.array([points[r].min(axis=0) for r in leaves])
        self.high = np.array([points[r].max(axis=0) for r in leaves])

    def search(self, own_id: int, query: np.ndarray, k: int, confidence: float) -> list[tuple[float, int]]:
        """The best (cosine, id) found, other than ``own_id``.

        Leaves are verified nearest first, a few at first and then twice as many each time."""
        length = np.linalg.norm(query)
        unit = query / length
        point = unit @ self.directions
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        distance = (gap * gap).sum(axis=1)
        order = np.argsort(distance)
        best, score, at, step = np.empty(0, np.int64), np.empty(0), 0, 2
        while at < order.size:
            if best.size == k:
                reach = max(2 - 2 * score[-1], 1e-12)
                if chi_square_cdf(distance[order[at]] / reach, self.dims) >= confidence:
                    break
            spans = [(self.starts[i], self.ends[i]) for i in order[at : at + step]]
            rows = np.concatenate([best, *(np.arange(*s) for s in spans)])
            rough = np.concatenate([score, *(self.unit[slice(*s)] @ unit for s in spans)])
            rough[self.ids[rows] == own_id] = -np.inf
            floor = np.partition(rough, -k)[-k] - 1e-9 if rough.size > k else -2.0
            rows = rows[rough >= max(floor, -2.0)]
            exact = (self.vectors[rows] * query).sum(axis=1) / (self.length[rows] * length)
            top = np.lexsort((self.ids[rows], -exact))[:k]
            best, score = rows[top], exact[top]
            at, step = at + step, 2 * step
        return list(zip(score.tolist(), self.ids[best].tolist()))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors divided by a power of two near their largest component: same directions, and no length overflows."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _usable(vector: Column) -> Column:
    """Not NULL or zero, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    confidence: float = 0.9,
    block_rows: int = 20_000,
    query_rows: int = 2_000,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found of every row that ``is_query`` marks.

    Score is the cosine in double precision, ties go to the smaller id, and a row is never
    its own neighbour.  Vectors that are NULL, zero, or hold NULL or non-finite components
    take no part, and vectors of different lengths are not compared.  Of rows that repeat
    an id and its vector one counts."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("v"))).dropDuplicates(["id", "v"]).withColumn("width", F.size("v"))
    total = rows.count()
    blocks, groups = max(1, -(-total // block_rows)), max(1, -(-total // (50 * query_rows)))
    base = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = rows.where("asks").withColumn("query_group", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(groups)).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    held = base.withColumn("query_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            index = ProjectedIndex(block["id"].to_numpy(), _scaled(np.stack(block["v"].to_numpy())))
            for query, vector in zip(queries["id"], _scaled(np.stack(queries["v"].to_numpy()))):
                found += [(query, i, s) for s, i in index.search(query, vector, k, confidence)]
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    keys = ["block", "query_group", "width"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "id"))), 1, k).alias("best"))
    ranked = best.select("query_id", F.posexplode("best").alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.far")).alias("score"))
