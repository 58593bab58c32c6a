"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstat.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (``a``, ``b``) to the least node it is connected to.

    Every round hangs all larger neighbours of a node on the least one, then the
    smaller ones, until only stars are left; their number is logarithmic in
    practice. Lists of neighbours are never gathered: rows are aggregated to a
    minimum and joined back, so a node with very many edges is no hot spot.
    Returns ``node`` and ``component``, without the components' least nodes.
    """
    now, before = materialize(_down(edges)), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _down(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(least, "a")
        now = materialize(_down(hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))))
        state = tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
