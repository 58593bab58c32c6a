"""Exact search for the largest inner products, through distances to pivots.

Components become whole numbers, so scores are exact. Vectors get one more component that
makes all of them equally long, and queries are stretched to that length; the largest
inner product is then the smallest distance. The index keys every vector by its nearest pivot and the
distance to it. Cut by that key, each pivot is surrounded by annuli of some
``ANNULUS`` vectors. By the triangle inequality, a vector is at least as far from a query as their distances
to a pivot differ. A query opens the annuli with the least such bound, then those
further out whose bound still allows a better score than its worst one; the others
stay closed.

Blocks of queries meet single annuli, so no task holds more than one of each. Equal vectors are
searched once; of those only the smallest ids can be among the best, and only they enter
the index. Vectors that are null or hold null or non-finite components take no part, nor do
rows without an id; of vectors of different lengths the shorter are filled with zeros. Scores
must fit 64 bits. Repeated rows count once. Fewer candidates than wanted give fewer rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpstat.llm.common import stored
from chirpstat.sources.tables import read_table

SCALE = 1024
PIVOTS = 64
ANNULUS = 4096
MOST_ANNULI = 1 << 16  # annuli get larger beyond this many, so that their list stays small
QUERY_BLOCK = 8192
TOGETHER = 256  # queries whose scores against an annulus are held at a time
OPENED_FIRST = 2
BEST = 10
QUERY_EVERY = 100


def whole_vectors(vectors: DataFrame, vec: str = "embedding") -> DataFrame:
    """Distinct ``vec_id`` and ``vector``, in whole numbers, of the rows that take part."""
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where("vec_id IS NOT NULL").select("vec_id", F.col(vec).cast("array<double>").alias("vector")).where(sound)
            .select("vec_id", F.transform("vector", lambda x: F.floor(x * SCALE)).alias("vector")).distinct())


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal length."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


class Pivots:
    """Distances to the pivots in the space where all vectors are equally long."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.longest = max(longest, 1.0)
        self.points = self.lifted(vectors)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that gives them the common length."""
        floats = vectors.astype(float)
        return np.column_stack([floats, np.sqrt(np.maximum(self.longest ** 2 - (floats ** 2).sum(1), 0))])

    def stretched(self, queries: np.ndarray) -> np.ndarray:
        """Queries at the common length; their order of inner products stays."""
        floats = queries.astype(float)
        size = np.sqrt((floats ** 2).sum(1, keepdims=True))
        return np.column_stack([floats * (self.longest / np.maximum(size, 1e-300)), np.zeros(len(floats))])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """From every point to every pivot."""
        return np.sqrt(np.maximum(2 * self.longest ** 2 - 2 * points @ self.points.T, 0))

    def best_scores(self, queries: np.ndarray, annuli: pd.DataFrame) -> np.ndarray:
        """A bound for the inner products of every query with the vectors of every annulus."""
        away = self.distances(self.stretched(queries))[:, annuli["pivot"]]
        gap = np.maximum(np.maximum(annuli["inner"].to_numpy() - away, away - annuli["outer"].to_numpy()), 0)
        # Distances near zero carry the square root of the rounding error.
        gap = np.maximum(gap - 1e-6 * self.longest, 0)
        size = np.sqrt((queries.astype(float) ** 2).sum(1, keepdims=True))
        return (self.longest - gap ** 2 / (2 * self.longest)) * size + 1


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows; in floating point where every sum of it is exact."""
    longest = [np.sqrt((x.astype(float) ** 2).sum(1).max()) for x in (a, b)]
    if longest[0] * longest[1] < 1 << 52:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _search(wanted: int, width: int):
    """The best vectors of an annulus for each query of a block, if they reach its ``least`` score."""
    def run(annulus: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0, np.int64)})]
        if len(annulus) and len(queries):
            annulus = annulus.sort_values("vec_id")
            ids, vectors = annulus["vec_id"].to_numpy(), _matrix(annulus["vector"], width)
            for at in range(0, len(queries), TOGETHER):
                part = queries.iloc[at:at + TOGETHER]
                scores = inner_products(_matrix(part["vector"], width), vectors)
                best = np.argsort(-scores, axis=1, kind="stable")[:, :wanted]
                who, scores = np.repeat(np.arange(len(part)), best.shape[1]), np.take_along_axis(scores, best, 1).ravel()
                good = scores >= part["least"].to_numpy()[who]
                found.append(pd.DataFrame({"query": part["query"].to_numpy()[who], "vec_id": ids[best.ravel()], "score": scores})[good])
        return pd.concat(found)

    return run


def largest_products(queries: DataFrame, base: DataFrame, best: int = BEST, annulus: int = ANNULUS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``best`` rows of ``base`` for every row of ``queries``, both from :func:`whole_vectors`.

    Returns ``query_id, rank, vec_id, score``; equal scores are ranked by ``vec_id``. A
    row is no candidate of its own id.
    """
    wanted = best + 1  # one may be the query itself
    copies = Window.partitionBy("vector").orderBy("vec_id")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    few = stored(base.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= wanted)
                 .select("vec_id", "vector", length.alias("length")), "whole-vectors")
    count, longest, width = few.agg(F.count("*"), F.coalesce(F.max("length"), F.lit(0.0)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    chosen = few.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    pivots = Pivots(_matrix(chosen["vector"], width), longest)

    def keyed(batches):
        for rows in batches:
            away = pivots.distances(pivots.lifted(_matrix(rows["vector"], width)))
            yield rows[["vec_id", "vector"]].assign(pivot=away.argmin(1), distance=away.min(1))

    n_annuli = max(1, min(MOST_ANNULI, -(-count // annulus)))
    index = (few.mapInPandas(keyed, "vec_id bigint, vector array<bigint>, pivot int, distance double")
             .repartitionByRange(n_annuli, "pivot", "distance", "vec_id").withColumn("part", F.spark_partition_id()))
    index = stored(index, "pivot-distance-index")
    annuli = index.groupBy("part", "pivot").agg(F.min("distance").alias("inner"), F.max("distance").alias("outer")).toPandas()

    asked = queries.groupBy("vector").agg(F.min("vec_id").alias("query"))
    blocks = 1 + asked.count() // query_block
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)))

    def opened(first: bool):
        """Annuli for each query: those with the best bounds, or the others that could hold better scores."""
        def run(batches):
            for rows in batches:
                bounds = pivots.best_scores(_matrix(rows["vector"], width), annuli)
                near = np.argsort(np.argsort(-bounds, axis=1, kind="stable"), axis=1) < OPENED_FIRST
                who, which = np.nonzero(near if first else ~near & (bounds >= rows["least"].to_numpy()[:, None]))
                yield rows.iloc[who].assign(part=annuli["part"].to_numpy()[which], pivot=annuli["pivot"].to_numpy()[which])
        return run

    def searched(asking: DataFrame, first: bool) -> DataFrame:
        pairs = stored(asking.mapInPandas(opened(first), "query bigint, vector array<bigint>, block bigint, least bigint, part int, pivot int"), "opened-annuli")
        needed = pairs.select("part", "pivot", F.col("block").alias("asking")).distinct()
        vectors = index.join(needed, ["part", "pivot"]).groupBy("part", "pivot", "asking")
        return vectors.cogroup(pairs.groupBy("part", "pivot", "block")).applyInPandas(_search(wanted, width), "query bigint, vec_id bigint, score bigint")

    lowest = F.lit(-(1 << 63)).cast("bigint")
    near = stored(searched(asked.withColumn("least", lowest), True), "near-scores")
    worst = near.groupBy("query").agg(F.count("*").alias("n"), F.sort_array(F.collect_list("score"), False).alias("scores"))
    least = F.when(F.col("n") >= wanted, F.get("scores", F.lit(wanted - 1))).otherwise(lowest)
    far = searched(asked.join(worst.select("query", least.alias("least")), "query"), False)
    order = [F.desc("score"), F.col("vec_id")]
    merged = near.unionByName(far).withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("n") <= wanted)
    each = queries.join(asked.select("vector", "query"), "vector").select("query", F.col("vec_id").alias("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (each.join(merged, "query").where("vec_id != query_id").withColumn("rank", rank)
            .where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score"))


def embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth id with all other vectors."""
    base = whole_vectors(read_table(spark, sf_dir, "embeddings"))
    return largest_products(base.where(F.col("vec_id") % QUERY_EVERY == 0), base)
