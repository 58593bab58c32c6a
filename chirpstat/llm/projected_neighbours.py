"""Nearest neighbours by largest inner product, found in a low-dimensional projection.

Vectors get one more component that makes all of them equally long, so the largest
inner product is the smallest distance. They are projected onto ``PROJECTED`` random
normal directions. The squared ratio of projected to true distance then follows a
chi-square law, whatever the vectors are. Each block of vectors keeps its projections
in a kd-tree. For a query, the leaves are opened in order of projected distance and
their vectors compared in full. The search stops as soon as a vector closer than the
worst one found would, with probability ``CONFIDENCE``, have been met already.

All rows are indexed. Blocks of queries meet blocks of vectors, and the best of every
block are merged, so no task holds more than one block. Equal vectors are searched
once; of those only the smallest ids can be among the nearest, and only they enter
the index. Vectors that are null, zero, or hold null or non-finite components take no
part, nor do rows without an id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpstat.llm.common import stored
from chirpstat.sources.tables import read_table

PROJECTED = 8
CONFIDENCE = 0.95
LEAF = 64
BLOCK = 16_384  # vectors indexed together
TOGETHER = 512  # queries that one task searches at a time
NEAREST = 20
QUERY_EVERY = 20


def chi_square_bound(confidence: float, degrees: int) -> float:
    """Value that a chi-square variable of even degrees exceeds with 1 - confidence."""
    def below(x: float) -> float:
        term, total = 1.0, 1.0
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        return 1 - np.exp(-x / 2) * total

    low, high = 0.0, 50.0 * degrees
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


class ProjectedTree:
    """kd-tree over the projections of one block of equally long vectors."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 7):
        self.vectors, self.rough, self.longest = vectors, vectors.astype(np.float32), longest
        lift = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, PROJECTED))
        points = vectors @ self.axes[:-1] + lift[:, None] * self.axes[-1]
        self.leaves, waiting = [], [np.arange(len(vectors))]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            axis = np.ptp(points[rows], axis=0).argmax()
            rows = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
            waiting += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
        self.low = np.stack([points[rows].min(0) for rows in self.leaves])
        self.high = np.stack([points[rows].max(0) for rows in self.leaves])
        self.bound = chi_square_bound(CONFIDENCE, PROJECTED)

    def search(self, queries: np.ndarray, nearest: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, positions and inner products of the nearest vectors of each query.

        All queries advance together: in every round each opens its next leaves, and a
        leaf is read once for all queries that want it.
        """
        size = np.sqrt((queries ** 2).sum(1))
        points, rough = queries / size[:, None] * self.longest @ self.axes[:-1], queries.astype(np.float32)
        away = sum(np.maximum(np.maximum(self.low[:, k] - points[:, k, None], points[:, k, None] - self.high[:, k]), 0) ** 2
                   for k in range(PROJECTED))
        turn = away.argsort(1).argsort(1)
        away.sort(1)
        asks, rows, scores = np.empty(0, int), np.empty(0, int), np.empty(0)
        worst, going, at, step = np.full(len(queries), -np.inf), np.ones(len(queries), bool), 0, 4
        while going.any() and at < len(self.leaves):
            opened = going[:, None] & (turn >= at) & (turn < at + step)
            for leaf in np.flatnonzero(opened.any(0)):
                asking, held = np.flatnonzero(opened[:, leaf]), self.leaves[leaf]
                # Single precision rules most vectors out; the others are compared in double.
                near = rough[asking] @ self.rough[held].T >= (worst - 1e-4 * size * self.longest)[asking, None]
                who, which = np.nonzero(near)
                who, which = asking[who], held[which]
                asks, rows = np.append(asks, who), np.append(rows, which)
                scores = np.append(scores, (self.vectors[which] * queries[who]).sum(1))
            best = np.lexsort((ids[rows], -scores, asks))
            place = np.arange(len(best)) - np.searchsorted(asks[best], asks[best])
            best = best[place < nearest]
            asks, rows, scores, place = asks[best], rows[best], scores[best], place[place < nearest]
            last = place == nearest - 1
            worst[asks[last]] = scores[last]
            at, step = at + step, 2 * step
            if at < len(self.leaves):
                distance = 2 * self.longest ** 2 - 2 * self.longest * worst / size
                going &= away[:, at] < self.bound * distance
        return asks, rows, scores


def usable(vectors: DataFrame, vec: str = "embedding") -> DataFrame:
    """Distinct ``vec_id`` and ``vector`` (doubles) of the rows that take part."""
    vector = F.col(vec).cast("array<double>")
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    return vectors.where("vec_id IS NOT NULL").select("vec_id", vector.alias("vector")).where(sound).distinct()


def nearest_neighbours(queries: DataFrame, base: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The nearest rows of ``base`` for every row of ``queries``, both from :func:`usable`.

    Returns ``query_id, rank, vec_id, score``. A row is no neighbour of itself; fewer
    candidates than ``nearest`` give fewer rows.
    """
    wanted = nearest + 1  # one may be the query itself
    copies = Window.partitionBy("vector").orderBy("vec_id")
    few = base.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= wanted).drop("n")
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    few = stored(few.withColumn("size", size), "vectors")
    count, longest = few.agg(F.count("*"), F.max("size")).first()
    blocks = max(1, -(-count // BLOCK))
    asked = queries.groupBy("vector").agg(F.min("vec_id").alias("query"))
    pieces = few.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "vector")
    spread = asked.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"), "query", "vector")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        ids, tree = left["vec_id"].to_numpy(), ProjectedTree(np.stack(left["vector"]), longest)
        found = []
        for at in range(0, len(right), TOGETHER):
            part = right.iloc[at:at + TOGETHER]
            asks, rows, scores = tree.search(np.stack(part["vector"]), wanted, ids)
            found.append(pd.DataFrame({"query": part["query"].to_numpy()[asks], "vec_id": ids[rows], "score": scores}))
        return pd.concat(found)

    found = pieces.groupBy("block").cogroup(spread.groupBy("block")).applyInPandas(search, "query bigint, vec_id bigint, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    merged = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= wanted).drop("n")
    each = queries.join(asked, "vector").select("query", F.col("vec_id").alias("query_id"))
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (each.join(merged, "query").where("vec_id != query_id").withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, among all vectors."""
    base = usable(read_table(spark, sf_dir, "embeddings"))
    return nearest_neighbours(base.where(F.col("vec_id") % QUERY_EVERY == 0), base)
