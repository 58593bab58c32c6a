"""Conversations, rebuilt from which post answers which."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstat.operators import chains


def summaries(posts: DataFrame) -> DataFrame:
    """``root_id, posts, accounts, depth, first_ts, last_ts`` per conversation.

    ``posts`` has ``id, ts, author, answers``, one row per id. A root that is not
    among the posts still names its conversation, but adds no post to it. Posts that
    answer each other in a circle, or lead into one, are left out.
    """
    ends = chains.ends(posts.where("id IS NOT NULL AND answers IS NOT NULL").select(F.col("id").alias("node"), F.col("answers").alias("next")))
    answering = posts.join(ends, posts["id"] == ends["node"]).select("root", "steps", "author", "ts")
    opening = posts.where("answers IS NULL").select(F.col("id").alias("root"), F.lit(0).cast("bigint").alias("steps"), "author", "ts")
    per_account = (answering.unionByName(opening).groupBy("root", "author")
                   .agg(F.count(F.lit(1)).alias("posts"), F.max("steps").alias("depth"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return (per_account.groupBy(F.col("root").alias("root_id"))
            .agg(F.sum("posts").alias("posts"), F.count("author").alias("accounts"), F.max("depth").cast("int").alias("depth"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
            .where("depth > 0"))
