"""Exact nearest neighbours of every vector of a table among all of them.

Vectors are grouped around centers. No inner product of q with a member of a
group exceeds q.center + |q| radius, so once q knows k good neighbours from its own block, the groups
whose bound is lower can be left out. Only pairs of blocks with a group left to search meet in a
task. How the centers are chosen bears on speed alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from safetrace.operators.ranking import top_k
from safetrace.operators.vectors import arrow_matrix, assign_nearest, local_topk, slices
from safetrace.session import ensure_checkpoint_dir

MOST_GROUPS, SAMPLED_PER_GROUP = 1024, 16
#: Rows of a task that are scored together against all that may answer.
ASKED_AT_ONCE = 256


def group_centers(vectors: DataFrame, vec: str, dim: int, groups: int, seed: int = 7) -> np.ndarray:
    """Centers from a few rounds of k-means over a bounded sample."""
    rows = vectors.select(vec).orderBy(F.rand(seed)).limit(groups * SAMPLED_PER_GROUP).toArrow()
    x = arrow_matrix(rows.column(vec), dim)
    centers = np.unique(x, axis=0)
    centers = centers[np.random.default_rng(seed).permutation(len(centers))[:groups]]
    for _ in range(5):
        near = np.argmin((centers * centers).sum(axis=1) - 2 * x @ centers.T, axis=1)
        sums, n = np.zeros_like(centers), np.bincount(near, minlength=len(centers))
        np.add.at(sums, near, x)
        centers = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centers)
    return centers


@dataclass
class Scorer:
    """What a task needs to score the rows of one or two blocks."""
    k: int
    dim: int
    vec: str
    vec_id: str

    def best(self, rows: pa.Table, directions: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        """The best answers to each asking row; a direction marks the rows that ask and those that answer."""
        # Only the answering side is held in double precision as a whole.
        ids, x = rows.column(self.vec_id).to_numpy(), arrow_matrix(rows.column(self.vec), self.dim, None)
        found = [(ids[:0], ids[:0], np.zeros(0))]
        for asks, answers in directions:
            asking, a_ids, a = np.flatnonzero(asks), ids[answers], x[answers].astype(np.float64)
            for at in range(0, len(asking), ASKED_AT_ONCE):
                q = asking[at:at + ASKED_AT_ONCE]
                scores = a @ x[q].astype(np.float64).T
                found += [(np.full(len(i), ids[q[j]]), a_ids[i], scores[i, j]) for j, i in local_topk(scores, a_ids, self.k)]
        return pa.table(dict(zip(["query_id", self.vec_id, "score"], [np.concatenate(c) for c in zip(*found)])))


class NeighbourJoin:
    """The ``k`` rows of ``vectors`` with the greatest inner product for each row, itself included."""

    def __init__(self, vectors: DataFrame, *, k: int, dim: int, vec: str, vec_id: str, block_rows: int = 16384) -> None:
        ensure_checkpoint_dir(vectors.sparkSession)
        self.k, self.dim, self.vec, self.vec_id, self.scorer = k, dim, vec, vec_id, Scorer(k, dim, vec, vec_id)
        kind = vectors.schema[vec_id].dataType
        self.hit = StructType().add("query_id", kind).add(vec_id, kind).add("score", DoubleType())
        n = vectors.count()
        self.centers = group_centers(vectors, vec, dim, max(1, min(MOST_GROUPS, math.ceil(4 * n / block_rows)))) if n else np.zeros((1, dim))
        near = assign_nearest(vectors, vec, self.centers, [vec_id, vec])
        sizes = near.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("dist2").alias("dist2")).collect()
        self.radius = np.zeros(len(self.centers))
        self.radius[[r.cluster for r in sizes]] = [math.sqrt(r.dist2) for r in sizes]
        # Large groups are dealt to several blocks; each group's blocks are numbered in turn.
        parts = np.zeros(len(self.centers), int)
        parts[[r.cluster for r in sizes]] = [math.ceil(r.n / block_rows) for r in sizes]
        self.first = np.concatenate([[0], np.cumsum(parts)])
        first, count = (F.array(*[F.lit(int(x)) for x in xs]) for xs in (self.first[:-1], np.maximum(parts, 1)))
        block = F.get(first, F.col("cluster")) + F.pmod(F.xxhash64(vec_id), F.get(count, F.col("cluster"))).cast("int")
        self.vectors = near.select(vec_id, vec, block.alias("block")).checkpoint()

    def within_blocks(self) -> DataFrame:
        """(query_id, id, score): each vector's best in its own block."""
        scorer = self.scorer

        def best(rows: pa.Table) -> pa.Table:
            return scorer.best(rows, [(np.ones(rows.num_rows, bool),) * 2])
        return self.vectors.groupBy("block").applyInArrow(best, self.hit)

    def block_pairs(self, own: DataFrame) -> DataFrame:
        """(low, high): pairs of different blocks that may hold neighbours better than the ``own`` ones."""
        k, dim, vec, centers, radius, first = self.k, self.dim, self.vec, self.centers, self.radius, self.first
        known = own.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("kth")).withColumnRenamed("query_id", self.vec_id)

        def open_groups(batches):
            for b in slices(batches):
                q, kth = arrow_matrix(b.column(vec), dim), b.column("kth").fill_null(-np.inf).to_numpy()
                bound = q @ centers.T + np.linalg.norm(q, axis=1)[:, None] * radius
                # The slack covers rounding.
                row, group = np.nonzero(bound >= kth[:, None] - 1e-9 * (1 + np.abs(kth[:, None])))
                pairs = np.unique(np.stack([b.column("block").to_numpy()[row], group], axis=1), axis=0)
                pairs = [(x, y) for x, g in pairs.tolist() for y in range(first[g], first[g + 1]) if x != y]
                yield pa.RecordBatch.from_arrays([pa.array([f(p) for p in pairs], pa.int32()) for f in (min, max)], names=["low", "high"])
        return self.vectors.join(known, self.vec_id).select(vec, "block", "kth").mapInArrow(open_groups, "low int, high int").distinct()

    def neighbours(self) -> DataFrame:
        """(query_id, id, score, rank); of equal scores the smaller id is better."""
        order = [F.col("score").desc(), F.col(self.vec_id)]
        if self.first[-1] <= 1:
            return top_k(self.within_blocks(), self.k, order, partition=["query_id"])
        own = self.within_blocks().checkpoint()
        pairs = self.block_pairs(own)
        met = pairs.withColumn("block", F.explode(F.array("low", "high"))).join(self.vectors, "block")

        scorer = self.scorer

        def best(rows: pa.Table) -> pa.Table:
            low = rows.column("block").to_numpy() == rows.column("low")[0].as_py()
            return scorer.best(rows, [(low, ~low), (~low, low)])
        others = met.groupBy("low", "high").applyInArrow(best, self.hit)
        return top_k(own.unionByName(others), self.k, order, partition=["query_id"])
