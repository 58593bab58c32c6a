"""The full report of every window: hashtags and tracked entities, each sorted by count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstat.functions.text import count_matching, hashtags_of, mention_tokens
from chirpstat.functions.windows import window_of
from chirpstat.operators.ingest import computed_once
from chirpstat.operators.ranking import global_rank
from chirpstat.sources.settings import Entity

HASHTAG, MENTION = "hashtag", "mention"
COUNT_SCHEMA = "window_start TIMESTAMP, section STRING, name STRING, count BIGINT"


def section_counts(posts: DataFrame, entities: Sequence[Entity], window_seconds: int) -> DataFrame:
    """``window_start, section, name, count`` of hashtags and entities, from one aggregation.

    Entities have a row in every window with posts, with 0 if none mentions them. Serves
    batch frames and streams; a stream with a watermark keeps no closed window.
    """
    row = lambda section, name, n: F.struct(F.lit(section).alias("section"), name.alias("name"), n.cast("bigint").alias("n"))
    split = computed_once(posts.select(window_of("ts", window_seconds).alias("window"), "text"), ["window"],
                          _tags=hashtags_of("text"), _toks=mention_tokens("text"))
    rows = [F.transform("_tags", lambda tag: row(HASHTAG, tag, F.lit(1)))]
    if entities:
        rows.append(F.array(*(row(MENTION, F.lit(e.entity), count_matching(F.col("_toks"), e.aliases)) for e in entities)))
    return (split.select("window", F.inline(F.concat(*rows))).groupBy("window", "section", "name").agg(F.sum("n").alias("count"))
            .select(F.col("window.start").alias("window_start"), "section", "name", "count"))


def in_report_order(counts: DataFrame) -> DataFrame:
    """``window_start, section, position, name, count`` sorted for reading, however large a window is.

    All rows are numbered across the cluster; a row's position is its number from the
    first of its section.
    """
    ranked = global_rank(counts, [F.col("window_start").asc(), F.col("section").asc(), F.col("count").desc(), F.col("name").asc()], "_at")
    first = ranked.groupBy("window_start", "section").agg(F.min("_at").alias("_first"))
    return (ranked.join(first, ["window_start", "section"])
            .select("window_start", "section", (F.col("_at") - F.col("_first") + 1).alias("position"), "name", "count")
            .orderBy("window_start", "section", "position"))
