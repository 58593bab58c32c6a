"""Hashtags that most accounts used of late, over overlapping windows, kept current by a stream.

Windows that overlap share most of their posts. Time is therefore cut into slices of which every window is made
up. A post is read once and stored as its account's use of a hashtag in one slice; a batch then
ranks only the windows that it touches, from the stored slices around it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpstat.functions.text import hashtags_of
from chirpstat.functions.windows import epoch_seconds
from chirpstat.operators import ingest
from chirpstat.operators.ranking import rank_within
from chirpstat.session import fresh_dir
from chirpstat.sources.settings import load_preset
from chirpstat.streaming.io import DEFAULT_COMPACT_EVERY, keyed_upsert, read_keyed, run
from chirpstat.streaming.jobs import DEFAULT_PRESET, _feed, _writer

USE = ["slice", "hashtag", "author"]
TRENDING_SCHEMA = "window_end TIMESTAMP, rank INT, hashtag STRING, accounts BIGINT"


def uses(posts: DataFrame, length: int, slide: int) -> DataFrame:
    """``slice, hashtag, author``: who used what, with the slice's start in seconds since the epoch."""
    at = epoch_seconds("ts")
    return (posts.where("author IS NOT NULL")
            .select((at - F.pmod(at, F.lit(math.gcd(length, slide)))).alias("slice"), F.explode(F.array_distinct(hashtags_of("text"))).alias("hashtag"), "author"))


def _ends(length: int, slide: int) -> Column:
    """Ends of all windows that hold the row's slice: the multiples of ``slide`` after it, up to ``length`` seconds later."""
    first = F.col("slice") - F.pmod("slice", F.lit(slide)) + slide
    return F.when(first <= F.col("slice") + length, F.sequence(first, F.col("slice") + length, F.lit(slide).cast("bigint")))


def updater(uses_table: str, top_table: str, length: int, slide: int, k: int | None, compact_every: int = DEFAULT_COMPACT_EVERY):
    """``foreachBatch`` function that stores a batch's uses and ranks the windows that they fall into.

    A window's accounts only ever grow, so it never has fewer ranks than before. A batch that is
    delivered again replaces its own rows and changes nothing.
    """
    put_uses = keyed_upsert(uses_table, USE, ["used"], compact_every)
    put_top = keyed_upsert(top_table, ["window_end", "rank"], ["hashtag", "accounts"], compact_every)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        try:
            put_uses(batch.withColumn("used", F.lit(True)), batch_id)
            first, last = (F.lit(t).cast("bigint") for t in batch.agg(F.min("slice"), F.max("slice")).first())
            touched = batch.select("slice").distinct().select(F.explode(_ends(length, slide)).alias("_end")).distinct()
            around = (read_keyed(batch.sparkSession, uses_table, USE, ["used"], upto=batch_id)
                      .where(F.col("slice").between(first - length, last + length)))
            counts = (around.select(F.explode(_ends(length, slide)).alias("_end"), "hashtag", "author").join(touched, "_end", "left_semi")
                      .distinct().groupBy("_end", "hashtag").agg(F.count(F.lit(1)).alias("accounts")))
            ranked = rank_within(counts, ["_end"], [F.col("accounts").desc(), F.col("hashtag").asc()], k)
            put_top(ranked.select(F.timestamp_seconds("_end").alias("window_end"), "rank", "hashtag", "accounts"), batch_id)
        finally:
            batch.unpersist()
    return update


def start_trending(lines: DataFrame, uses_table: str, top_table: str, checkpoint: str, length: int, slide: int, k: int | None,
                   bounded: bool = False, interval: str = "1 second") -> StreamingQuery:
    """The ``k`` hashtags with most accounts in each window of ``length`` seconds that ends at a multiple of ``slide``."""
    return (_writer(uses(ingest.valid_posts(lines), length, slide), "trending_hashtags", checkpoint, bounded, interval, "append")
            .foreachBatch(updater(uses_table, top_table, length, slide, k)).start())


def read_trending(spark: SparkSession, table: str) -> DataFrame:
    """``window_end, rank, hashtag, accounts`` as of the last finished batch."""
    return read_keyed(spark, table, ["window_end", "rank"], ["hashtag", "accounts"], TRENDING_SCHEMA)


def trending_hashtags(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET, length: int = 3600) -> DataFrame:
    """Bounded run over the stored feed, with a list every ``slide_seconds`` of the preset."""
    p = load_preset(spark, base, preset)
    root = fresh_dir(spark, "trending_hashtags")
    run(start_trending(_feed(spark, base), f"{root}/uses", f"{root}/top", f"{root}/checkpoint", length, p.slide_seconds, p.top_k, bounded=True))
    return read_trending(spark, f"{root}/top")
