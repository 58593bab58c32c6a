"""Following links from row to row to where they end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstat.session import materialize


def ends(links: DataFrame) -> DataFrame:
    """``node, root, steps``: where the links from each ``node`` to its ``next`` end, and after how many steps.

    ``links`` has one row per node, without nulls. Every pass doubles the steps that all
    nodes have taken, so a chain of a million links takes 20 passes. Nodes in a circle, and
    those that lead into one, have no row: the passes stop at the first one in which no
    chain ends, as longer chains would have had a node that ends in it.
    """
    links = materialize(links.select("node", "next"))
    linked = links.select(F.col("node").alias("next"), F.lit(True).alias("open"))
    reached = materialize(links.join(linked, "next", "left").select(
        "node", F.col("next").alias("root"), F.lit(1).cast("bigint").alias("steps"), F.coalesce("open", F.lit(False)).alias("open")))
    while True:
        onward = reached.select(F.col("node").alias("root"), F.col("root").alias("_root"), F.col("steps").alias("_steps"), F.col("open").alias("_open"))
        moved = materialize(reached.where("open").join(onward, "root").select(
            "node", F.col("_root").alias("root"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_open").alias("open")))
        ended = reached.where("NOT open")
        if moved.where("NOT open").isEmpty():
            return ended.drop("open")
        reached = ended.unionByName(moved)
