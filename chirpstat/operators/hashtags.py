"""Hashtag counting: occurrences per window, top-k, totals and merges.

A hashtag is a space-separated token whose first character is ``#``, kept
exactly as written, so case, trailing punctuation and a cut-off ``#…`` make
distinct keys. Counting filters the token array before exploding it, so only
hashtag occurrences become rows, and every aggregation combines partial counts
in each task before the shuffle: a very hot hashtag or window costs one row per
task, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpstat.functions.text import hashtags_of
from chirpstat.functions.windows import window_of, window_start
from chirpstat.operators.ranking import global_rank, rank_within


def hashtag_order() -> list[Column]:
    """Count descending, then hashtag ascending in code point order."""
    return [F.col("count").desc(), F.col("hashtag").asc()]


def occurrences(posts: DataFrame, window_seconds: int | None, text_col: str = "text",
                time_col: str = "ts") -> DataFrame:
    """One row per hashtag occurrence: ``window_start`` (if windowed) and ``hashtag``."""
    cols: list[Column] = []
    if window_seconds is not None:
        cols.append(window_start(time_col, window_seconds).alias("window_start"))
    return posts.select(*cols, F.explode(hashtags_of(text_col)).alias("hashtag"))


def count_per_window(posts: DataFrame, window_seconds: int, text_col: str = "text",
                     time_col: str = "ts") -> DataFrame:
    """``window_start, hashtag, count`` for every window and hashtag that occurs."""
    occ = posts.select(window_of(time_col, window_seconds).alias("window"),
                       F.explode(hashtags_of(text_col)).alias("hashtag"))
    return (occ.groupBy("window", "hashtag")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("window.start").alias("window_start"), "hashtag", "count"))


def count_parsed_per_window(posts: DataFrame, window_seconds: int,
                            tags_col: str = "hashtags", time_col: str = "ts") -> DataFrame:
    """Counts from the parsed hashtag entities instead of the split text."""
    return (posts.select(window_start(time_col, window_seconds).alias("window_start"),
                         F.explode(tags_col).alias("hashtag"))
            .groupBy("window_start", "hashtag")
            .agg(F.count(F.lit(1)).alias("count")))


def count_all(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Un-windowed ``hashtag, count`` over all posts."""
    return (occurrences(posts, None, text_col)
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("count")))


def report_order(window_counts: DataFrame) -> DataFrame:
    """Counts sorted for reading: window, then count descending, then hashtag."""
    return window_counts.orderBy("window_start", F.col("count").desc(), "hashtag")


def top_per_window(counts: DataFrame, k: int | None) -> DataFrame:
    """``window_start, rank, hashtag, count`` with rank <= k (all ranks when k is None).

    Ranks are by count descending, then hashtag ascending in code point order,
    numbered without gaps.
    """
    ranked = rank_within(counts, ["window_start"], hashtag_order(), k)
    return ranked.select("window_start", "rank", "hashtag", "count")


def totals(window_counts: DataFrame) -> DataFrame:
    """``hashtag, count`` summed over windows, each window added once."""
    return window_counts.groupBy("hashtag").agg(F.sum("count").cast("bigint").alias("count"))


def top_totals(window_counts: DataFrame, k: int | None) -> DataFrame:
    """Totals of each window's top-k rows only, with the number of such windows."""
    top = top_per_window(window_counts, k)
    return (top.groupBy("hashtag")
            .agg(F.sum("count").cast("bigint").alias("count"),
                 F.count(F.lit(1)).alias("windows")))


def leaderboard(totals_df: DataFrame) -> DataFrame:
    """``hashtag, count, rank`` over all hashtags, ranked across the cluster."""
    ranked = global_rank(totals_df.select("hashtag", "count"), hashtag_order())
    return ranked.select("hashtag", "count", "rank")


def merge_counts(frames: Sequence[DataFrame]) -> DataFrame:
    """Add ``hashtag, count`` tables; a hashtag missing on one side counts as 0.

    This is a full outer join on the key with missing counts as zero, written
    as a union and one aggregation so any number of inputs costs one shuffle.
    """
    if not frames:
        raise ValueError("nothing to merge")
    unioned = frames[0].select("hashtag", "count")
    for f in frames[1:]:
        unioned = unioned.unionByName(f.select("hashtag", "count"))
    return unioned.groupBy("hashtag").agg(F.sum("count").cast("bigint").alias("count"))


def earliest_windows(window_counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest window starts that have hashtag rows."""
    return (window_counts.select("window_start").distinct()
            .orderBy("window_start").limit(n))


def merge_windows(window_counts: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Merge the counts of two windows (default: the earliest two with hashtags)."""
    if starts is None:
        starts = earliest_windows(window_counts, 2)
    # At most two rows: a bounded broadcast.
    picked = window_counts.join(F.broadcast(starts), "window_start", "left_semi")
    return merge_counts([picked])


def trend(window_counts: DataFrame, window_seconds: int) -> DataFrame:
    """``window_start, hashtag, count, previous_count, change`` against the window before.

    The previous window is the one ``window_seconds`` earlier, whether or not
    it had posts (0 when the hashtag did not occur there). It is found by an
    equi-join on the shifted window start, so no group is ever gathered into
    one task.
    """
    shifted = window_counts.select(
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(window_seconds))).alias("window_start"),
        "hashtag", F.col("count").alias("previous_count"))
    joined = window_counts.join(shifted, ["window_start", "hashtag"], "left")
    previous = F.coalesce("previous_count", F.lit(0)).cast("bigint")
    return joined.select("window_start", "hashtag", "count", previous.alias("previous_count"),
                         (F.col("count") - previous).cast("bigint").alias("change"))
