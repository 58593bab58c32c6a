"""Batch jobs over the stored archive of post documents.

Archive posts are one row per post id: documents with text and an event time,
copies resolved to the greatest ``_id``.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstat.functions.text import count_matching, hashtags_of, mention_tokens
from chirpstat.functions.windows import utc_date, window_start
from chirpstat.operators import archive as A
from chirpstat.operators import hashtags as H
from chirpstat.operators import mentions as M
from chirpstat.session import fresh_dir, materialize
from chirpstat.sources.settings import load_entities, load_preset
from chirpstat.sources.tables import matching_paths, read_archive, read_prior_totals

DEFAULT_PRESET = "notebook"


def archive_posts(spark: SparkSession, base: str) -> DataFrame:
    """``id, ts, text, followers, hashtags, has_hashtag``, one row per post."""
    return A.posts(read_archive(spark, base)).select("id", "ts", "text", "followers", "hashtags", "has_hashtag")


def _posts(spark: SparkSession, base: str, columns=("text",)) -> DataFrame:
    return A.posts(read_archive(spark, base), columns)


def _hashtag_counts(spark: SparkSession, base: str, window_seconds: int, text: str = "text") -> DataFrame:
    """Window counts with each document's hashtags extracted before copies are resolved."""
    sources = ("text", "full_text") if text != "text" else ("text",)
    tags = hashtags_of(F.coalesce("full_text", "text") if text != "text" else F.col("text"))
    posts = A.posts_with(read_archive(spark, base), {"_tags": tags}, sources=sources)
    return H.count_parsed_per_window(posts, window_seconds, tags_col="_tags")


def _mention_counts(spark: SparkSession, base: str, window_seconds: int, kind: str) -> DataFrame:
    """Window mention counts with each document's counts computed before copies are resolved."""
    ents = load_entities(spark, base, kind)
    if not ents:
        return M.count_per_window(_posts(spark, base), ents, window_seconds)
    docs = A.posts_with(read_archive(spark, base), _count_columns(ents),
                        shared={"_toks": mention_tokens("text")})
    return M.unpivot_sums(M.sum_counts(docs, ents, window_seconds), ents)


def _count_columns(ents) -> dict:
    """Token count and per-entity mention counts of a document's token array ``_toks``."""
    toks = F.col("_toks")
    counts = {"_tokens": F.size(toks)}
    for i, e in enumerate(ents):
        counts[f"_m{i}"] = count_matching(toks, e.aliases)
    return counts


def archive_hashtag_counts(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Hashtag counts per window over the whole archive (raw-token rule)."""
    p = load_preset(spark, base, preset)
    return _hashtag_counts(spark, base, p.window_seconds)


def archive_party_mentions(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Mention counts per window for the preset's entity kind, over the archive."""
    p = load_preset(spark, base, preset)
    return _mention_counts(spark, base, p.window_seconds, p.entity_kind)


def archive_mention_evolution(spark: SparkSession, base: str, preset: str = "daily") -> DataFrame:
    """Cumulative mentions per entity over the preset's first N windows from the earliest post."""
    p = load_preset(spark, base, preset)
    ents = load_entities(spark, base, p.entity_kind)
    counts = materialize(_mention_counts(spark, base, p.window_seconds, p.entity_kind))
    grid = M.grid(counts, ents, p.window_seconds, first_n=p.windows_reported, through_n=True)
    return M.evolution(grid)


def parsed_hashtag_counts(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Counts per window of the parsed hashtag entities (no ``#``, case kept)."""
    p = load_preset(spark, base, preset)
    return H.count_parsed_per_window(_posts(spark, base, ("hashtags",)), p.window_seconds)


def full_text_hashtag_counts(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Hashtag counts per window over the full text of cut posts."""
    p = load_preset(spark, base, preset)
    return _hashtag_counts(spark, base, p.window_seconds, text="full_text")


def lost_extended_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Hashtags missed by reading the cut ``text`` instead of the full text."""
    return A.lost_hashtags(_posts(spark, base, ("text", "full_text")))


WINDOW_COUNT_SCHEMA = "window_start TIMESTAMP, hashtag STRING, count BIGINT, window_date DATE"


def write_window_counts(counts: DataFrame, path: str, span: tuple[datetime, datetime] | None = None) -> None:
    """Write window counts partitioned by UTC window date, replacing only the windows given.

    With a ``span`` of recomputed times, all windows that start within it are replaced, also
    those that no longer have a hashtag; without one, only the windows of ``counts``.
    The other windows of the same dates are read first, stored aside and written
    back with the new ones; other dates are not touched, so reruns are idempotent.
    The rebalance hint gathers a date in few files and splits a large one over tasks.
    """
    spark = counts.sparkSession
    if matching_paths(spark, f"{path}/window_date=*"):
        counts = materialize(counts)
        stored = spark.read.schema(WINDOW_COUNT_SCHEMA).parquet(path)
        within = F.lit(False) if span is None else F.col("window_start").between(*map(F.lit, span))
        windows = materialize(counts.select("window_start").unionByName(stored.where(within).select("window_start")).distinct())
        dates = [r[0] for r in windows.select(utc_date("window_start")).distinct().collect()]
        same_dates = stored.where(F.col("window_date").isin(dates))
        kept = materialize(same_dates.join(windows, "window_start", "left_anti").select(*counts.columns))
        emptied = (same_dates.select("window_date").distinct()
                   .join(counts.unionByName(kept).select(utc_date("window_start").alias("window_date")).distinct(), "window_date", "left_anti"))
        # A partition is only replaced by rows, so a date without any gets one that readers skip.
        blanks = emptied.select(F.timestamp_seconds(F.unix_date("window_date") * 86400).alias("window_start"), F.lit(None).cast("string").alias("hashtag"),
                                F.lit(0).cast("bigint").alias("count"))
        counts = counts.unionByName(kept).unionByName(materialize(blanks))
    (counts.withColumn("window_date", utc_date("window_start"))
     .hint("rebalance", "window_date")
     .sortWithinPartitions("window_start", F.col("count").desc(), "hashtag")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_date").parquet(path))


def read_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """``window_start, hashtag, count`` of a table written by ``write_window_counts``."""
    return spark.read.schema(WINDOW_COUNT_SCHEMA).parquet(path).where("hashtag IS NOT NULL").select("window_start", "hashtag", "count")


def archive_backfill(spark: SparkSession, base: str, out: str | None = None,
                     preset: str = DEFAULT_PRESET) -> DataFrame:
    """Recompute window hashtag counts from the archive into ``out`` and read them back.

    All windows from the earliest to the latest post are recomputed, whether or not they still have hashtags.
    """
    out = out or fresh_dir(spark, "archive_backfill")
    seconds = load_preset(spark, base, preset).window_seconds
    bounds = _posts(spark, base, ()).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    span = bounds.select(window_start("first", seconds), "last").first() or (None, None)
    write_window_counts(_hashtag_counts(spark, base, seconds), out, None if span[0] is None else tuple(span))
    return read_window_counts(spark, out)


CARRIED_TOTALS_VIEW = "carried_hashtag_totals"


def carried_totals(prior: DataFrame, window_counts: DataFrame) -> DataFrame:
    """Prior totals plus new window counts, with the latest window that added to each."""
    new = window_counts.select("hashtag", "count", F.col("window_start").alias("last_window_start"))
    both = prior.select("hashtag", "count", "last_window_start").unionByName(new)
    return both.groupBy("hashtag").agg(F.sum("count").cast("bigint").alias("count"),
                                       F.max("last_window_start").alias("last_window_start"))


def publish_snapshot(df: DataFrame, root: str, view: str) -> DataFrame:
    """Write ``df`` as a new snapshot folder under ``root`` and point ``view`` at it.

    Snapshots are never modified after they are written. A snapshot counts once its
    success marker is there, which is written last, so every session that reads with
    ``latest_snapshot`` sees the old table or the new one, never a partial write.
    """
    spark = df.sparkSession
    path = f"{root}/snapshot={time.time_ns()}"
    df.write.mode("errorifexists").parquet(path)
    spark.read.schema(df.schema).parquet(path).createOrReplaceGlobalTempView(view)
    return spark.table(f"global_temp.{view}")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot under ``root``, from whichever session, or None."""
    done = matching_paths(spark, f"{root}/snapshot=*/_SUCCESS")
    newest = max(done, key=lambda path: int(path.split("/snapshot=")[1].split("/")[0]), default=None)
    return None if newest is None else spark.read.parquet(newest.removesuffix("/_SUCCESS"))


def merge_carried_totals(spark: SparkSession, base: str, out: str | None = None,
                         preset: str = DEFAULT_PRESET, view: str = CARRIED_TOTALS_VIEW) -> DataFrame:
    """Upsert the archive's hashtag counts into the totals carried from an earlier session."""
    root = out or fresh_dir(spark, "carried_totals")
    merged = carried_totals(read_prior_totals(spark, base), archive_hashtag_counts(spark, base, preset))
    return publish_snapshot(merged, root, view)


def archive_replay_lines(spark: SparkSession, base: str) -> DataFrame:
    """Archive documents as JSON feed lines in event-time order, for replays."""
    return A.replay_lines(read_archive(spark, base))
