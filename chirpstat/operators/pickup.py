"""How much others use a hashtag shortly before and after an account posts it.

Posts are not compared in pairs. Time is cut into parts as long as the span. A post looks at its own part and at the two
beside it, and reads running totals there, so a busy hashtag is spread over its parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What a row reads, in the order in which rows of the same time are sorted: only USE rows add to the totals.
FROM_EARLIER, UP_TO, USE, INTO_LATER = range(4)


def _nearby(uses: DataFrame, keys: list[str], span: int) -> DataFrame:
    """``account_id, hashtag, posts, before, after``: uses with the same ``keys`` around each use, in several rows to add up."""
    at, part = F.col("at"), F.col("at") - F.pmod("at", F.lit(span))
    row = lambda part, time, role: F.struct(part.alias("part"), time.alias("time"), F.lit(role).alias("role"))
    rows = uses.select("account_id", "hashtag", "uses", F.inline(F.array(
        row(part - span, at - span, FROM_EARLIER), row(part, at, UP_TO), row(part, at, USE), row(part + span, at + span, INTO_LATER))))
    same = Window.partitionBy(*keys, "part")
    own = F.when(F.col("role") == USE, F.col("uses")).otherwise(0)
    counted = rows.select("account_id", "hashtag", "uses", "role", own.alias("posts"),
                          F.sum(own).over(same.orderBy("time", "role")).alias("_until"), F.sum(own).over(same).alias("_all"))
    until, rest = F.col("uses") * F.col("_until"), F.col("uses") * (F.col("_all") - F.col("_until"))
    role = F.col("role")
    return counted.select("account_id", "hashtag", "posts", F.when(role == FROM_EARLIER, rest).when(role == UP_TO, until).otherwise(0).alias("before"),
                          F.when(role == USE, rest).when(role == INTO_LATER, until).otherwise(0).alias("after"))


def around(posts: DataFrame, span_seconds: int) -> DataFrame:
    """``account_id, hashtag, posts, before, after`` from ``account_id, ts`` and the distinct ``tags`` of each post.

    ``before`` and ``after`` add up, over the account's posts with the hashtag, the posts of other accounts with it
    up to ``span_seconds`` earlier or later. Posts of the same moment count in neither; posts without an account don't count.
    """
    span = span_seconds * 1_000_000
    uses = (posts.where("account_id IS NOT NULL").select("account_id", F.unix_micros("ts").alias("at"), F.explode("tags").alias("hashtag"))
            .groupBy("account_id", "hashtag", "at").agg(F.count(F.lit(1)).alias("uses")))
    everyone = _nearby(uses, ["hashtag"], span)
    themselves = _nearby(uses, ["account_id", "hashtag"], span).select(
        "account_id", "hashtag", F.lit(0).cast("bigint").alias("posts"), (-F.col("before")).alias("before"), (-F.col("after")).alias("after"))
    return everyone.unionByName(themselves).groupBy("account_id", "hashtag").agg(*[F.sum(c).alias(c) for c in ("posts", "before", "after")])
