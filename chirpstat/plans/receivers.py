"""The two receiver presets end to end, as batch jobs over the stored feed.

Both parse the feed once into a posts table under the output folder, then
derive every report from it, so no report re-reads or re-parses raw lines and
each report's lineage starts at a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstat.operators import hashtags as H
from chirpstat.operators import ingest
from chirpstat.operators import mentions as M
from chirpstat.plans.archive import read_window_counts, write_window_counts
from chirpstat.session import fresh_dir
from chirpstat.sources.settings import load_entities, load_preset
from chirpstat.sources.tables import read_feed

LATEST_MENTIONS_VIEW = "receiver_latest_mentions"
REPORT_WINDOWS = 5


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write a report table to a new folder (an existing one is an error) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_posts(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Valid feed posts (``line_no, ts, text``) written once and read back."""
    return _store(ingest.valid_posts(read_feed(spark, base)).select("line_no", "ts", "text"), f"{out}/posts")


def script_receiver(spark: SparkSession, base: str, out: str | None = None, preset: str = "script") -> DataFrame:
    """Candidate mentions per 15-second window, cumulative over the first five windows.

    Writes, under ``out``: per-window hashtag counts (by window date), per-window
    mention counts, hashtag totals over all windows (each window added once),
    the cumulative evolution and the mention matrix; publishes the latest
    window's mention counts as a global temporary view. Returns the evolution.
    """
    out = out or fresh_dir(spark, "script_receiver")
    p = load_preset(spark, base, preset)
    ents = load_entities(spark, base, p.entity_kind)
    posts = stored_posts(spark, base, out)
    write_window_counts(H.count_per_window(posts, p.window_seconds), f"{out}/hashtag_counts")
    window_counts = read_window_counts(spark, f"{out}/hashtag_counts")
    _store(H.totals(window_counts), f"{out}/hashtag_totals")
    mentions = _store(M.count_per_window(posts, ents, p.window_seconds), f"{out}/mention_counts")
    M.latest_window(mentions).createOrReplaceGlobalTempView(LATEST_MENTIONS_VIEW)
    grid = M.grid(mentions, ents, p.window_seconds, first_n=REPORT_WINDOWS, through_n=True)
    evolution = _store(M.evolution(grid), f"{out}/mention_evolution")
    _store(M.matrix(evolution, REPORT_WINDOWS), f"{out}/mention_matrix")
    return evolution.select("entity", "window_no", "window_start", "mentions", "cumulative")


def notebook_receiver(spark: SparkSession, base: str, out: str | None = None,
                      preset: str = "notebook") -> DataFrame:
    """Top hashtags per 5-minute window and their totals, with party mentions.

    Writes, under ``out``: the per-window top-k table, per-window party mention
    counts with alias groups, and the cumulative evolution of the first five
    windows. Returns ``hashtag, count, windows`` summed over the windows where
    each hashtag made the top k.
    """
    out = out or fresh_dir(spark, "notebook_receiver")
    p = load_preset(spark, base, preset)
    ents = load_entities(spark, base, p.entity_kind)
    posts = stored_posts(spark, base, out)
    top = _store(H.top_per_window(H.count_per_window(posts, p.window_seconds), p.top_k), f"{out}/top_hashtags")
    mentions = _store(M.count_per_window(posts, ents, p.window_seconds), f"{out}/mention_counts")
    grid = M.grid(mentions, ents, p.window_seconds, first_n=REPORT_WINDOWS, through_n=True)
    _store(M.evolution(grid), f"{out}/mention_evolution")
    return top.groupBy("hashtag").agg(F.sum("count").cast("bigint").alias("count"),
                                      F.count(F.lit(1)).alias("windows"))
