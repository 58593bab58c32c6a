"""Influence of accounts: how often an endless random walk over their links visits them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstat.session import materialize

FOLLOW = 0.85
TOLERANCE = 5e-4
STEPS = 8  # steps of the walk between two stored states


def links(posts: DataFrame) -> DataFrame:
    """``source, target, weight``: how many posts of an account address another one.

    ``posts`` has the ``author`` and the array ``addressed``. Nulls and links to
    oneself are left out; a post counts once for each account it addresses.
    """
    return (posts.where("author IS NOT NULL")
            .select(F.col("author").alias("source"), F.explode(F.array_distinct("addressed")).alias("target"))
            .where("target IS NOT NULL AND target != source")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight")))


def visit_shares(edges: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """``account, share`` of every account at either end of ``edges`` (``source, target, weight``).

    Each step follows one of the current account's links with probability ``follow``,
    in proportion to weight; otherwise, and always from an account without links, it
    goes to any account. Both kinds of jump reach all accounts alike, so the shares
    are proportional to the expected visits after one jump to each account. These
    visits only grow from step to step. The walk ends when the rest that is still to
    come is below ``tolerance`` of every account's share. A step shuffles partial
    sums per account; links are dealt by source once.
    """
    total = edges.groupBy("source").agg(F.sum("weight").alias("_all"))
    moves = materialize(edges.join(total, "source").select("source", "target", (follow * F.col("weight") / F.col("_all")).alias("_chance"))
                        .repartition("source"))
    accounts = materialize(moves.select(F.explode(F.array("source", "target")).alias("account")).distinct())
    once = accounts.withColumn("visits", F.lit(1.0))
    now = once
    rest = follow ** STEPS / (1 - follow ** STEPS)
    while True:
        after = now
        for _ in range(STEPS):
            moved = (moves.join(after, moves["source"] == after["account"])
                     .select(F.col("target").alias("account"), (F.col("visits") * F.col("_chance")).alias("visits")))
            after = once.unionByName(moved).groupBy("account").agg(F.sum("visits").alias("visits"))
        after = materialize(after)
        grown = after.join(now.withColumnRenamed("visits", "_before"), "account").agg(
            F.max(1 - F.col("_before") / F.col("visits")), F.sum("visits")).first()
        if grown[0] is None or grown[0] * rest <= tolerance:
            return after.select("account", (F.col("visits") / F.lit(grown[1] or 1.0)).alias("share"))
        now = after
