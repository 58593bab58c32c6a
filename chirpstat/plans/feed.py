"""Batch jobs over the raw feed lines.

Every job takes a session and the folder holding the tables, reads only what
it needs, and returns a DataFrame; jobs that publish something write it first.
Posts are the valid lines of the feed; repeated deliveries count again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstat.functions.posts import VALID
from chirpstat.functions.text import fold, hashtags_of, mention_tokens, space_tokens
from chirpstat.functions.windows import window_start
from chirpstat.operators import hashtags as H
from chirpstat.operators import ingest, keywords, lateness, mentions as M, report, sketches
from chirpstat.session import fresh_dir, materialize
from chirpstat.sources.settings import load_entities, load_preset
from chirpstat.sources.tables import read_feed

DEFAULT_PRESET = "notebook"
LINE_STATUS_SCHEMA = "line_no BIGINT, arrived_at TIMESTAMP, value STRING, status STRING"


def feed_posts(spark: SparkSession, base: str) -> DataFrame:
    """Valid posts of the feed with ``line_no, arrived_at, id, ts, text, followers, hashtags, retweeted``."""
    return ingest.valid_posts(read_feed(spark, base))


def validate_records(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """``line_no, status`` for every feed line; rejected lines kept in a quarantine table.

    One pass writes a status table under ``out`` (default: a fresh folder under
    the work folder), partitioned by status: every line has its number and
    status, and only rejected lines keep their raw value and arrival time, so
    the quarantine is the partitions other than ``valid`` (``quarantine``).
    """
    out = out or fresh_dir(spark, "line_status")
    rejected = F.col("status") != VALID
    (ingest.classify_lines(read_feed(spark, base))
     .select("line_no", "status", F.when(rejected, F.col("arrived_at")).alias("arrived_at"),
             F.when(rejected, F.col("value")).alias("value"))
     .write.mode("errorifexists").partitionBy("status").parquet(out))
    return spark.read.schema(LINE_STATUS_SCHEMA).parquet(out).select("line_no", "status")


def quarantine(spark: SparkSession, status_table: str) -> DataFrame:
    """Rejected lines (``line_no, status, arrived_at, value``) of a table written by ``validate_records``."""
    return (spark.read.schema(LINE_STATUS_SCHEMA).parquet(status_table).where(F.col("status") != VALID)
            .select("line_no", "status", "arrived_at", "value"))


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Lines per validation status, with the first and last line number."""
    return ingest.status_summary(ingest.classify_lines(read_feed(spark, base)))


def parse_posts(spark: SparkSession, base: str) -> DataFrame:
    """``line_no, id, ts, text, followers`` of each valid line."""
    return feed_posts(spark, base).select("line_no", "id", "ts", "text", "followers")


def project_posts(spark: SparkSession, base: str) -> DataFrame:
    """``line_no, followers, text, hashtags, has_hashtag`` of each valid line."""
    return ingest.projected(feed_posts(spark, base))


def preview_posts(spark: SparkSession, base: str, rows: int = 10) -> DataFrame:
    """The first valid lines by arrival number, as a console preview shows them."""
    return (feed_posts(spark, base).select("line_no", "text", "hashtags")
            .orderBy("line_no").limit(rows))


def legacy_projection(spark: SparkSession, base: str) -> DataFrame:
    """``line_no, text, hashtags, retweeted``; no hashtags gives an empty array."""
    return feed_posts(spark, base).select(
        "line_no", "text", F.coalesce("hashtags", F.array().cast("array<string>")).alias("hashtags"),
        "retweeted")


def fold_accents(spark: SparkSession, base: str) -> DataFrame:
    """``line_no, folded``: each post's text with Latin accents folded out."""
    return feed_posts(spark, base).select("line_no", fold("text").alias("folded"))


def _positions(posts: DataFrame, tokens) -> DataFrame:
    return (posts.select("line_no", F.posexplode(tokens).alias("_pos", "token"))
            .select("line_no", (F.col("_pos") + 1).cast("int").alias("position"), "token"))


def normalized_tokens(spark: SparkSession, base: str) -> DataFrame:
    """``line_no, position, token`` for the mention-matching tokens."""
    return _positions(feed_posts(spark, base), mention_tokens("text"))


def space_tokens_of_posts(spark: SparkSession, base: str) -> DataFrame:
    """``line_no, position, token`` for the raw space-separated tokens."""
    return _positions(feed_posts(spark, base), space_tokens("text"))


def hashtag_counts(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """``window_start, hashtag, count`` per window of the preset."""
    p = load_preset(spark, base, preset)
    return H.count_per_window(feed_posts(spark, base), p.window_seconds)


def top_hashtags(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """``window_start, rank, hashtag, count`` for the preset's top-k per window."""
    p = load_preset(spark, base, preset)
    return H.top_per_window(H.count_per_window(feed_posts(spark, base), p.window_seconds), p.top_k)


def _mention_counts(spark: SparkSession, base: str, p, kind: str, posts: DataFrame | None = None) -> DataFrame:
    posts = feed_posts(spark, base) if posts is None else posts
    return M.count_per_window(posts, load_entities(spark, base, kind), p.window_seconds)


def candidate_mentions(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Per window and candidate: matching tokens and all other tokens."""
    p = load_preset(spark, base, preset)
    return _mention_counts(spark, base, p, "candidate")


def party_mentions(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Per window and party: tokens matching any alias, and all other tokens."""
    p = load_preset(spark, base, preset)
    return _mention_counts(spark, base, p, "party")


def preset_mentions(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Mention counts for the entity kind the preset names."""
    p = load_preset(spark, base, preset)
    return _mention_counts(spark, base, p, p.entity_kind)


def mention_reach(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Per window and entity: posts mentioning it and their authors' summed followers."""
    p = load_preset(spark, base, preset)
    return M.reach_per_window(feed_posts(spark, base), load_entities(spark, base, p.entity_kind), p.window_seconds)


def mention_buckets(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """``window_start, entity, matched, count``: matched and other tokens as two rows."""
    return M.buckets(preset_mentions(spark, base, preset))


def mention_share(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """``window_start, entity, mentions, share`` of the window's tokens."""
    return M.share(preset_mentions(spark, base, preset))


def entity_token_matches(spark: SparkSession, base: str) -> DataFrame:
    """Every normalised token that mentions a tracked entity of either kind."""
    return M.token_matches_long(feed_posts(spark, base), load_entities(spark, base))


def window_token_totals(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """``window_start, posts, tokens, hashtags`` per window with posts."""
    p = load_preset(spark, base, preset)
    per_post = feed_posts(spark, base).select(
        window_start("ts", p.window_seconds).alias("window_start"),
        F.size(mention_tokens("text")).alias("_t"), F.size(hashtags_of("text")).alias("_h"))
    return per_post.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("_t").cast("bigint").alias("tokens"),
        F.sum("_h").cast("bigint").alias("hashtags"))


def _tracked(spark: SparkSession, base: str, keyword_preset: str) -> DataFrame:
    kw = load_preset(spark, base, keyword_preset).keywords
    return keywords.track(feed_posts(spark, base), kw)


def track_keywords_script(spark: SparkSession, base: str) -> DataFrame:
    """``line_no, id`` of posts passing the script preset's subscription."""
    return _tracked(spark, base, "script").select("line_no", "id")


def track_keywords_notebook(spark: SparkSession, base: str) -> DataFrame:
    """``line_no, id`` of posts passing the notebook preset's subscription."""
    return _tracked(spark, base, "notebook").select("line_no", "id")


def keyword_flag(spark: SparkSession, base: str, preset: str = "script") -> DataFrame:
    """``line_no, has_keyword``: the producer's exact whole-token flag."""
    kw = load_preset(spark, base, preset).keywords
    return keywords.flag(feed_posts(spark, base), kw).select("line_no", "has_keyword")


def keyword_match_audit(spark: SparkSession, base: str, preset: str = "script") -> DataFrame:
    """Posts per combination of the subscription rule and the exact flag."""
    kw = load_preset(spark, base, preset).keywords
    return keywords.audit(feed_posts(spark, base), kw)


def tracked_hashtag_counts(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Hashtag counts per window over the posts the script subscription keeps."""
    p = load_preset(spark, base, preset)
    return H.count_per_window(_tracked(spark, base, "script"), p.window_seconds)


def tracked_candidate_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Candidate mentions per script window over the script subscription's posts."""
    p = load_preset(spark, base, "script")
    return _mention_counts(spark, base, p, "candidate", posts=_tracked(spark, base, "script"))


def tracked_hashtag_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """All hashtags of the tracked posts ranked by count, then hashtag."""
    return H.leaderboard(H.count_all(_tracked(spark, base, "script")))


def late_lines(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Valid lines the preset's watermark would drop, with how late they are."""
    p = load_preset(spark, base, preset)
    return lateness.late_lines(feed_posts(spark, base), p.watermark_seconds)


def late_line_rate(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Per window of arrival time: valid lines, those the watermark would drop, and their share."""
    p = load_preset(spark, base, preset)
    return lateness.late_rate(feed_posts(spark, base), p.watermark_seconds, p.window_seconds)


def _grid(spark: SparkSession, base: str, preset: str, first_n=None, through_n=False) -> DataFrame:
    p = load_preset(spark, base, preset)
    ents = load_entities(spark, base, p.entity_kind)
    counts = materialize(M.count_per_window(feed_posts(spark, base), ents, p.window_seconds))
    return M.grid(counts, ents, p.window_seconds, first_n=first_n, through_n=through_n)


def mention_grid(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """``window_start, entity, mentions`` for every window and entity of the run's span."""
    return _grid(spark, base, preset).select("window_start", "entity", "mentions")


def mention_evolution(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Cumulative mentions per entity after each of the first N windows."""
    n = load_preset(spark, base, preset).windows_reported
    return M.evolution(_grid(spark, base, preset, first_n=n))


def mention_matrix(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET, n: int = 5) -> DataFrame:
    """``entity, total_1 … total_n``: cumulative mentions after each reported window."""
    return M.matrix(M.evolution(_grid(spark, base, preset, first_n=n)), n)


def merge_hashtag_counts(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET,
                         a: datetime | None = None, b: datetime | None = None) -> DataFrame:
    """Hashtag counts of windows ``a`` and ``b`` added (default: earliest two with hashtags)."""
    if (a is None) != (b is None):
        raise ValueError("give both windows or neither")
    p = load_preset(spark, base, preset)
    counts = materialize(H.count_per_window(feed_posts(spark, base), p.window_seconds))
    if a is None:
        return H.merge_windows(counts)
    return H.merge_counts([counts.where(F.col("window_start") == F.lit(a)),
                           counts.where(F.col("window_start") == F.lit(b))])


def hashtag_trend(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Each window's hashtag counts next to the previous window's, to spot sudden rises."""
    p = load_preset(spark, base, preset)
    counts = materialize(H.count_per_window(feed_posts(spark, base), p.window_seconds))
    return H.trend(counts, p.window_seconds)


def hashtag_leaderboard(spark: SparkSession, base: str, out: str | None = None,
                        top_n: int | None = None) -> DataFrame:
    """``hashtag, count, rank`` over all posts; written to ``out`` and read back.

    ``top_n`` keeps the first ranks only, for a chart.
    """
    out = out or fresh_dir(spark, "hashtag_leaderboard")
    board = H.leaderboard(H.count_all(feed_posts(spark, base)))
    if top_n is not None:
        board = board.where(F.col("rank") <= top_n)
    board.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def top_hashtag_totals(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """``hashtag, count`` summed over the windows where it made the top-k."""
    p = load_preset(spark, base, preset)
    counts = H.count_per_window(feed_posts(spark, base), p.window_seconds)
    return H.top_totals(counts, p.top_k).select("hashtag", "count")


def hashtag_entity_cooccurrence(spark: SparkSession, base: str, kind: str = "party") -> DataFrame:
    """``entity, hashtag, count``: hashtag occurrences in posts mentioning each entity."""
    ents = load_entities(spark, base, kind)
    tokens = ingest.computed_once(feed_posts(spark, base), [], _toks=mention_tokens("text"), _tags=hashtags_of("text"))
    posts = tokens.select(M.mentioned_entities("_toks", ents).alias("_ents"), "_tags")
    # Exploding an empty array yields no row, so posts without a mention or a tag drop out here.
    pairs = (posts.select(F.explode("_ents").alias("entity"), "_tags")
             .select("entity", F.explode("_tags").alias("hashtag")))
    return pairs.groupBy("entity", "hashtag").agg(F.count(F.lit(1)).alias("count"))


LATEST_MENTIONS_VIEW = "latest_window_mentions"


def latest_window_mentions(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET,
                           view: str = LATEST_MENTIONS_VIEW) -> DataFrame:
    """The latest window's mention counts, published as a global temporary view."""
    M.latest_window(materialize(preset_mentions(spark, base, preset))).createOrReplaceGlobalTempView(view)
    return spark.table(f"global_temp.{view}")


def arrival_time_hashtag_counts(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Hashtag counts per window of arrival time instead of event time."""
    p = load_preset(spark, base, preset)
    posts = ingest.posts_by_arrival(read_feed(spark, base))
    return H.count_per_window(posts, p.window_seconds, time_col="arrived_at")


def approx_distinct_hashtags(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Estimated distinct hashtags per window (HyperLogLog++)."""
    p = load_preset(spark, base, preset)
    return sketches.distinct_per_window(H.occurrences(feed_posts(spark, base), p.window_seconds))


def approx_top_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Heavy-hitter hashtags of the whole feed from mergeable summaries."""
    return sketches.heavy_hitters(H.occurrences(feed_posts(spark, base), None))


def approx_hashtag_window_counts(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Per-window hashtag counts estimated from a count-min sketch per window."""
    p = load_preset(spark, base, preset)
    occurrences = materialize(H.occurrences(feed_posts(spark, base), p.window_seconds))
    return sketches.count_min_per_window(occurrences)


def window_report(spark: SparkSession, base: str, out: str | None = None, preset: str = "script") -> DataFrame:
    """Every window's hashtags and tracked entities by count; written to ``out`` in that order.

    The files of the report follow each other in reading order, as do the rows returned.
    """
    out = out or fresh_dir(spark, "window_report")
    p = load_preset(spark, base, preset)
    counts = report.section_counts(feed_posts(spark, base), load_entities(spark, base, p.entity_kind), p.window_seconds)
    ordered = report.in_report_order(counts)
    ordered.write.mode("errorifexists").parquet(out)
    return spark.read.schema(ordered.schema).parquet(out).orderBy("window_start", "section", "position")


def entity_hashtag_share(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Per window and party: the share of the posts mentioning the party that carry each hashtag."""
    p = load_preset(spark, base, preset)
    posts = ingest.computed_once(feed_posts(spark, base), ["ts"], _toks=mention_tokens("text"), _tags=F.array_distinct(hashtags_of("text")))
    # The null tag counts every post once, with or without hashtags.
    each = F.concat("_tags", F.array(F.lit(None).cast("string")))
    pairs = (posts.select(window_start("ts", p.window_seconds).alias("window_start"), each.alias("_tags"),
                          F.explode(M.mentioned_entities("_toks", load_entities(spark, base, "party"))).alias("entity"))
             .select("window_start", "entity", F.explode("_tags").alias("hashtag")))
    counts = materialize(pairs.groupBy("window_start", "entity", "hashtag").agg(F.count(F.lit(1)).alias("posts")))
    every = counts.where("hashtag IS NULL").select("window_start", "entity", F.col("posts").alias("entity_posts"))
    return (counts.where("hashtag IS NOT NULL").join(every, ["window_start", "entity"])
            .withColumn("share", F.col("posts") / F.col("entity_posts")))
