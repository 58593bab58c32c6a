"""What a campaign team reads each day about each party."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BRIEFING_SCHEMA = "day DATE, entity STRING, posts BIGINT, accounts BIGINT, new_accounts BIGINT, top_hashtag STRING, top_text STRING"
GROUP = ["day", "entity"]


def _most_frequent(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """The value with most rows per day and entity; of several, the smallest string."""
    return (rows.select(*GROUP, value.alias("_value")).groupBy(*GROUP, "_value").agg((-F.count(F.lit(1))).alias("_n"))
            .groupBy(*GROUP).agg(F.min(F.struct("_n", "_value"))["_value"].alias(name)))


def daily(posts: DataFrame) -> DataFrame:
    """One row per day and entity with a post about it, from ``day, author, text, tags`` and the entities ``about``.

    An account is new on the first day on which it posts about the entity. Counts are combined
    before each shuffle, so a busy party or a text that everyone repeats sends few rows.
    """
    each = posts.select("day", "author", "text", "tags", F.explode("about").alias("entity"))
    per_account = each.groupBy("entity", "author", "day").agg(F.count(F.lit(1)).alias("posts"))
    totals = per_account.groupBy(*GROUP).agg(F.sum("posts").alias("posts"), F.count("author").alias("accounts"))
    first = each.where("author IS NOT NULL").groupBy("entity", "author").agg(F.min("day").alias("day"))
    return (totals.join(first.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("new_accounts")), GROUP, "left")
            .join(_most_frequent(each, F.explode("tags"), "top_hashtag"), GROUP, "left")
            .join(_most_frequent(each, F.col("text"), "top_text"), GROUP, "left")
            .select(*GROUP, "posts", "accounts", F.coalesce("new_accounts", F.lit(0)).cast("bigint").alias("new_accounts"), "top_hashtag", "top_text"))
