"""Jobs about the campaign's accounts and messages, over the archive and the feed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstat.operators import archive as A
from chirpstat.functions.text import hashtags_of, mention_tokens
from chirpstat.functions.windows import utc_date, window_start
from chirpstat.operators import briefing, influence, mentions, names, pickup, retweets, threads, tone
from chirpstat.plans.archive import archive_posts
from chirpstat.plans.feed import feed_posts
from chirpstat.session import fresh_dir, materialize
from chirpstat.sources.settings import load_entities, load_preset
from chirpstat.sources.tables import read_archive
from chirpstat.sources.versioned import merge_rows, newest_version, read_versioned

MERGED_SCHEMA = "id BIGINT, ts TIMESTAMP, text STRING, followers BIGINT, hashtags ARRAY<STRING>, has_hashtag BOOLEAN, origin STRING"


def account_influence(spark: SparkSession, base: str) -> DataFrame:
    """``account_id, influence, addressed_by``: who is mentioned, retweeted and answered, and by how influential accounts."""
    addressed = F.concat(F.coalesce("mentioned", F.array().cast("array<bigint>")), F.array("replied_to"))
    posts = A.posts_with(read_archive(spark, base), {"author": F.col("author"), "addressed": addressed}, ("author", "mentioned", "replied_to"))
    edges = materialize(influence.links(posts))
    by = edges.groupBy("target").agg(F.count(F.lit(1)).alias("addressed_by"))
    shares = influence.visit_shares(edges)
    return (shares.join(by, shares["account"] == by["target"], "left")
            .select(F.col("account").alias("account_id"), F.col("share").alias("influence"),
                    F.coalesce("addressed_by", F.lit(0)).cast("bigint").alias("addressed_by")))


def retweet_spread(spark: SparkSession, base: str) -> DataFrame:
    """Per retweeted message: how often, by how many accounts, when, and the stored post it repeats."""
    needed = ("text", "full_text", "author", "screen_name")
    posts = A.posts_with(read_archive(spark, base), {c: F.col(c) for c in needed}, needed)
    return retweets.spread(materialize(retweets.with_message(posts)))


def reply_threads(spark: SparkSession, base: str) -> DataFrame:
    """Per conversation: its first post, how many posts and accounts took part, how deep it went and how long it lasted."""
    needed = ("author", "answers")
    return threads.summaries(materialize(A.posts_with(read_archive(spark, base), {c: F.col(c) for c in needed}, needed)))


def account_name_mentions(spark: SparkSession, base: str) -> DataFrame:
    """``name, mentions, posts`` for every account known to the archive that posts name, with or without ``@``."""
    known = F.concat(F.array("screen_name"), F.coalesce("mentioned_names", F.array().cast("array<string>")))
    posts = materialize(A.posts_with(read_archive(spark, base), {"tokens": mention_tokens("text"), "known": known},
                                     ("text", "screen_name", "mentioned_names")))
    return names.mentions(posts, posts.select(F.explode("known").alias("name")).distinct().select(names.plain_name(F.col("name")).alias("name")))


def hashtag_pickup(spark: SparkSession, base: str, span_seconds: int = 3600) -> DataFrame:
    """Per account and hashtag: how much others used the hashtag in the hour before and after the account's posts."""
    posts = A.posts_with(read_archive(spark, base), {"account_id": F.col("author"), "tags": F.array_distinct(hashtags_of("text"))}, ("author",))
    return pickup.around(materialize(posts.where(F.size("tags") > 0)), span_seconds)


def party_briefing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per day and party: posts, accounts, newcomers, the leading hashtag and the most repeated text; written under ``out``."""
    out = out or fresh_dir(spark, "party_briefing")
    about = F.array_distinct(mentions.mentioned_entities("_toks", load_entities(spark, base, "party")).cast("array<string>"))
    posts = A.posts_with(read_archive(spark, base), {"author": F.col("author"), "text": F.col("text"), "about": about},
                         ("text", "author"), shared={"_toks": mention_tokens("text")})
    posts = materialize(posts.where(F.size("about") > 0).select(utc_date("ts").alias("day"), "author", "text", hashtags_of("text").alias("tags"), "about"))
    briefing.daily(posts).write.mode("errorifexists").parquet(out)
    return spark.read.schema(briefing.BRIEFING_SCHEMA).parquet(out)


def merge_feed_into_archive(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Posts of archive and feed, each once, in a table under ``out`` that later runs update.

    The feed's newest delivery of a post replaces the archive's row. The first run
    stores the archive; every run then rewrites only the parts of the table in which the feed changes something.
    """
    out = out or fresh_dir(spark, "merged_archive")
    if newest_version(spark, out) is None:
        merge_rows(archive_posts(spark, base).withColumn("origin", F.lit("archive")), out)
    columns = ["ts", "text", "followers", "hashtags"]
    newest = (feed_posts(spark, base).where("id IS NOT NULL").groupBy("id").agg(F.max_by(F.struct(*columns), "line_no").alias("_post"))
              .select("id", "_post.*", F.coalesce(F.size("_post.hashtags") > 0, F.lit(False)).alias("has_hashtag"), F.lit("feed").alias("origin")))
    merge_rows(newest, out)
    return read_versioned(spark, out, MERGED_SCHEMA)


def live_party_tone(spark: SparkSession, base: str, out: str | None = None, preset: str = "daily") -> DataFrame:
    """Per window and party: the feed's posts about it, and how approving they read on average.

    The model learns from the archive and is stored under ``out`` for later runs, with its
    ``quality`` on posts kept out of training.
    """
    out = out or fresh_dir(spark, "party_tone")
    model, quality = tone.train(tone.signed_posts(archive_posts(spark, base)))
    quality.write.mode("errorifexists").parquet(f"{out}/quality")
    if model is not None:
        model.save(f"{out}/model")
    about = mentions.mentioned_entities("_toks", load_entities(spark, base, "party"))
    posts = (feed_posts(spark, base).select("ts", "text", mention_tokens("text").alias("_toks"))
             .select("text", window_start("ts", load_preset(spark, base, preset).window_seconds).alias("window_start"), about.alias("_about")))
    judged = tone.judge(posts.where(F.size("_about") > 0), model)
    return (judged.select("window_start", F.explode("_about").alias("entity"), "approval").groupBy("window_start", "entity")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("approval").alias("approval")))
