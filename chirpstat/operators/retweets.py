"""How far messages spread through retweets, and which stored posts they repeat.

A retweet's message may be cut off with ``…``. Its source then starts with the part
before. Instead of comparing texts in pairs, each possible source is cut to the lengths that messages of
its author's handle have, and cut texts meet messages by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpstat.session import materialize

RETWEET = r"(?s)\ART @([A-Za-z0-9_]+): (.*)\z"
CUT = "…"
WHOLE = -1  # length that stands for a text that is not cut


def _key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def with_message(posts: DataFrame) -> DataFrame:
    """``id, ts, author``, the ``handle`` in lower case, ``body`` and whether the post ``repeats`` another.

    ``posts`` has ``text``, ``full_text``, ``author`` and ``screen_name``. The body of a
    retweet is its message and the handle that of the source; other posts have their own.
    """
    repeats = F.col("text").rlike(RETWEET)
    return posts.select(
        "id", "ts", "author", repeats.alias("repeats"),
        F.lower(F.when(repeats, F.regexp_extract("text", RETWEET, 1)).otherwise(F.col("screen_name"))).alias("handle"),
        F.when(repeats, F.regexp_extract("text", RETWEET, 2)).otherwise(F.coalesce("full_text", "text")).alias("body"))


def spread(posts: DataFrame) -> DataFrame:
    """``handle, message, retweets, accounts, first_ts, last_ts, source_id`` from ``with_message`` rows."""
    told = posts.where("repeats").groupBy("handle", F.col("body").alias("message")).agg(
        F.count(F.lit(1)).alias("retweets"), F.count_distinct("author").alias("accounts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    known = F.when(F.col("message").endswith(CUT), F.col("message").substr(F.lit(1), F.length("message") - 1)).otherwise(F.col("message"))
    length = F.when(F.col("message").endswith(CUT), F.length("message") - 1).otherwise(WHOLE)
    told = materialize(told.withColumns({"_length": length, "_key": _key(known)}))
    # At most one entry per possible length of a message; stored, so that the join can split a busy handle.
    lengths = materialize(told.groupBy("handle").agg(F.collect_set("_length").alias("_lengths")))
    sources = (posts.where("NOT repeats").join(lengths, "handle").select("handle", "id", "body", F.explode("_lengths").alias("_length"))
               .where(F.length("body") >= F.col("_length")))
    part = F.when(F.col("_length") == WHOLE, F.col("body")).otherwise(F.col("body").substr(F.lit(1), F.col("_length")))
    first = sources.groupBy("handle", "_length", _key(part).alias("_key")).agg(F.min("id").alias("source_id"))
    return (told.join(first, ["handle", "_length", "_key"], "left")
            .select("handle", "message", "retweets", "accounts", "first_ts", "last_ts", "source_id"))
