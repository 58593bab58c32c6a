"""Structured Streaming jobs over feed lines.

Every job has a ``start_*`` form that takes a streaming DataFrame of feed lines
(``line_no, arrived_at, value``) and output locations and returns the running
query (one-second micro-batches by default, or a bounded run that stops once
the available input is consumed), and a ``(spark, base)`` form that runs it
bounded over the stored feed and returns the resulting table.

Counting uses the same operators as the batch jobs. State lives in the
checkpoint; sinks are either Spark's exactly-once file sink or ``foreachBatch``
writers keyed by batch id, so a replayed batch never adds twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpstat.functions.posts import MALFORMED, VALID
from chirpstat.functions.text import hashtags_of
from chirpstat.functions.windows import window_start
from chirpstat.operators import hashtags as H
from chirpstat.operators import ingest, keywords
from chirpstat.operators import mentions as M
from chirpstat.session import fresh_dir
from chirpstat.sources.settings import Entity, load_entities, load_preset
from chirpstat.sources.tables import matching_paths, read_prior_totals, table_path
from chirpstat.streaming.io import (DEFAULT_COMPACT_EVERY, batch_path, feed_stream, keyed_upsert, read_keyed,
                                    run, trigger_kwargs, write_batch)

DEFAULT_PRESET = "notebook"
HASHTAG_COUNT_SCHEMA = "window_start TIMESTAMP, hashtag STRING, count BIGINT"


def _feed(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return feed_stream(spark, table_path(base, "feed_lines"), max_files_per_trigger)


def _writer(df: DataFrame, name: str, checkpoint: str, bounded: bool, interval: str, mode: str):
    """Stream writer with a name unique to this run (active names must differ within a session)."""
    return (df.writeStream.queryName(f"{name}-{uuid.uuid4().hex[:8]}").outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(bounded, interval)))


# ---------------------------------------------------------------- hashtags

def start_hashtag_counts(lines: DataFrame, table: str, checkpoint: str, window_seconds: int,
                         bounded: bool = False, interval: str = "1 second",
                         watermark_seconds: int | None = None,
                         compact_every: int = DEFAULT_COMPACT_EVERY,
                         arrival_time: bool = False) -> StreamingQuery:
    """Windowed hashtag counts upserted by ``(window_start, hashtag)`` after every batch.

    Without a watermark every late line still counts and window state is kept;
    with one, state older than the watermark is dropped along with later lines.
    ``arrival_time`` windows lines by when they arrived instead of when they
    were posted; a line without an event time then still counts.
    """
    posts = ingest.posts_by_arrival(lines) if arrival_time else ingest.valid_posts(lines)
    time_col = "arrived_at" if arrival_time else "ts"
    if watermark_seconds is not None:
        posts = posts.withWatermark(time_col, f"{watermark_seconds} seconds")
    counts = H.count_per_window(posts, window_seconds, time_col=time_col)
    return (_writer(counts, "hashtag_counts", checkpoint, bounded, interval, "update")
            .foreachBatch(keyed_upsert(table, ["window_start", "hashtag"], ["count"], compact_every)).start())


def read_hashtag_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts of a table written by ``start_hashtag_counts``."""
    return read_keyed(spark, table, ["window_start", "hashtag"], ["count"], HASHTAG_COUNT_SCHEMA)


def stream_hashtag_counts(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Bounded streaming run of windowed hashtag counts over the stored feed."""
    p = load_preset(spark, base, preset)
    root = fresh_dir(spark, "stream_hashtag_counts")
    run(start_hashtag_counts(_feed(spark, base), f"{root}/counts", f"{root}/checkpoint",
                             p.window_seconds, bounded=True))
    return read_hashtag_counts(spark, f"{root}/counts")


def stream_upsert_window_counts(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Window counts merged by key into a persistent table, batch by batch."""
    return stream_hashtag_counts(spark, base, preset)


def start_running_totals(lines: DataFrame, table: str, checkpoint: str, bounded: bool = False,
                         interval: str = "1 second", compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Un-windowed hashtag totals kept as state, upserted by hashtag after every batch."""
    totals = H.count_all(ingest.valid_posts(lines))
    return (_writer(totals, "running_totals", checkpoint, bounded, interval, "update")
            .foreachBatch(keyed_upsert(table, ["hashtag"], ["count"], compact_every)).start())


def stream_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Bounded streaming run of running hashtag totals."""
    root = fresh_dir(spark, "stream_running_totals")
    run(start_running_totals(_feed(spark, base), f"{root}/totals", f"{root}/checkpoint", bounded=True))
    return read_keyed(spark, f"{root}/totals", ["hashtag"], ["count"], "hashtag STRING, count BIGINT")


def start_carried_totals(lines: DataFrame, prior: DataFrame, table: str, checkpoint: str,
                         bounded: bool = False, interval: str = "1 second") -> StreamingQuery:
    """Running totals that continue totals carried over from an earlier session.

    The prior totals are written once, as the table's base; the stream's own
    totals are upserted per key beside it, and readers add the two.
    """
    base_path = f"{table}/base"
    spark = lines.sparkSession
    if not _exists(spark, base_path):
        prior.select("hashtag", "count").write.mode("errorifexists").parquet(base_path)
    return start_running_totals(lines, f"{table}/stream", checkpoint, bounded, interval)


def read_carried_totals(spark: SparkSession, table: str) -> DataFrame:
    """Prior totals plus the stream's totals, one row per hashtag."""
    base = spark.read.parquet(f"{table}/base").select("hashtag", "count")
    stream = read_keyed(spark, f"{table}/stream", ["hashtag"], ["count"], "hashtag STRING, count BIGINT")
    return H.merge_counts([base, stream])


def stream_carried_totals(spark: SparkSession, base: str) -> DataFrame:
    """Bounded run continuing the prior hashtag totals with the feed."""
    root = fresh_dir(spark, "stream_carried_totals")
    run(start_carried_totals(_feed(spark, base), read_prior_totals(spark, base), f"{root}/totals",
                             f"{root}/checkpoint", bounded=True))
    return read_carried_totals(spark, f"{root}/totals")


def start_windowed_append(lines: DataFrame, path: str, checkpoint: str, window_seconds: int,
                          watermark_seconds: int, bounded: bool = False,
                          interval: str = "1 second") -> StreamingQuery:
    """Each window's counts written once, when the watermark closes it (file sink).

    Lines whose window has already closed are dropped, which keeps state bounded.
    """
    posts = ingest.valid_posts(lines).withWatermark("ts", f"{watermark_seconds} seconds")
    counts = H.count_per_window(posts, window_seconds)
    return (_writer(counts, "windowed_append", checkpoint, bounded, interval, "append")
            .format("parquet").option("path", path).start())


def stream_windowed_append(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Bounded run of closed-window counts under the preset's watermark."""
    p = load_preset(spark, base, preset)
    root = fresh_dir(spark, "stream_windowed_append")
    run(start_windowed_append(_feed(spark, base), f"{root}/windows", f"{root}/checkpoint",
                              p.window_seconds, p.watermark_seconds, bounded=True))
    return spark.read.schema(HASHTAG_COUNT_SCHEMA).parquet(f"{root}/windows")


# ------------------------------------------------------------- rankings

TOP_SCHEMA = "window_start TIMESTAMP, rank INT, hashtag STRING, count BIGINT"


def top_updater(counts_table: str, top_table: str, k: int | None, compact_every: int = DEFAULT_COMPACT_EVERY):
    """``foreachBatch`` function keeping a per-window top-k table current.

    Counts only grow, so a window's new top-k lies within its previous top-k
    and the rows this batch updated; only those are ranked. A window never has
    fewer ranks than before, so its rows are upserted by window and rank, and
    windows that the batch did not touch are not written.
    """
    put_counts = keyed_upsert(counts_table, ["window_start", "hashtag"], ["count"], compact_every)
    put_top = keyed_upsert(top_table, ["window_start", "rank"], ["hashtag", "count"], compact_every)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            updated = batch.select("window_start", "hashtag", "count")
            put_counts(updated, batch_id)
            previous = (read_top_hashtags(batch.sparkSession, top_table, upto=batch_id - 1).select("window_start", "hashtag", "count")
                        .join(updated.select("window_start").distinct(), "window_start", "left_semi")
                        .join(updated, ["window_start", "hashtag"], "left_anti"))
            put_top(H.top_per_window(previous.unionByName(updated), k), batch_id)
        finally:
            batch.unpersist()
    return update


def read_top_hashtags(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """``window_start, rank, hashtag, count`` of a table kept by ``start_top_hashtags``."""
    return read_keyed(spark, table, ["window_start", "rank"], ["hashtag", "count"], TOP_SCHEMA, upto)


def start_top_hashtags(lines: DataFrame, counts_table: str, top_table: str, checkpoint: str,
                       window_seconds: int, k: int | None, bounded: bool = False,
                       interval: str = "1 second") -> StreamingQuery:
    """Streaming window counts, ranked downstream after every batch into a top-k table."""
    counts = H.count_per_window(ingest.valid_posts(lines), window_seconds)
    return (_writer(counts, "top_hashtags", checkpoint, bounded, interval, "update")
            .foreachBatch(top_updater(counts_table, top_table, k)).start())


def stream_top_hashtags(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Bounded run maintaining each window's top hashtags."""
    p = load_preset(spark, base, preset)
    root = fresh_dir(spark, "stream_top_hashtags")
    run(start_top_hashtags(_feed(spark, base), f"{root}/counts", f"{root}/top", f"{root}/checkpoint",
                           p.window_seconds, p.top_k, bounded=True))
    return read_top_hashtags(spark, f"{root}/top")


LATEST_WINDOW_VIEW = "latest_window_hashtags"


def latest_publisher(table: str, view: str):
    """``foreachBatch`` function publishing the latest window's hashtag counts.

    The stream counts a marker row (NULL hashtag) per post, so a window with
    posts but no hashtags still counts as the latest. Each batch writes the
    latest window's rows as a new snapshot and repoints a global temporary view
    at it; counts only grow, so the previous snapshot plus this batch's updates
    hold every row of that window.
    """
    state: dict = {}

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            if "window" not in state:
                state["window"], state["batch"] = _latest_published(spark, table, batch_id)
            newest = batch.agg(F.max("window_start")).first()[0]
            current = state["window"]
            latest = newest if current is None or (newest is not None and newest > current) else current
            if latest is None:
                return
            rows = batch.where(F.col("window_start") == F.lit(latest))
            if current is not None and latest == current and _exists(spark, table):
                older = (spark.read.parquet(table).where(F.col("batch_id") == F.lit(state["batch"]))
                         .select("window_start", "hashtag", "count")
                         .join(rows.select("window_start", "hashtag"), ["window_start", "hashtag"], "left_anti"))
                rows = older.unionByName(rows.select("window_start", "hashtag", "count"))
            write_batch(rows.select("window_start", "hashtag", "count"), table, batch_id)
            state["window"], state["batch"] = latest, batch_id
            published = spark.read.parquet(batch_path(table, batch_id)).where(F.col("hashtag").isNotNull())
            published.createOrReplaceGlobalTempView(view)
        finally:
            batch.unpersist()
    return publish


def _latest_published(spark: SparkSession, table: str, before_batch: int | None):
    """Window and batch id of the newest snapshot, before ``before_batch`` if one is given."""
    if not _exists(spark, table):
        return None, None
    snaps = spark.read.parquet(table)
    if before_batch is not None:
        snaps = snaps.where(F.col("batch_id") < before_batch)
    last = snaps.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None, None
    return snaps.where(F.col("batch_id") == last).agg(F.max("window_start")).first()[0], last


def start_latest_window(lines: DataFrame, table: str, checkpoint: str, window_seconds: int,
                        view: str = LATEST_WINDOW_VIEW, bounded: bool = False,
                        interval: str = "1 second") -> StreamingQuery:
    """Keep the latest window's hashtag counts published as a SQL-visible view."""
    spark, posts = lines.sparkSession, ingest.valid_posts(lines)
    _, last = _latest_published(spark, table, None)
    shown = (spark.createDataFrame([], HASHTAG_COUNT_SCHEMA) if last is None
             else spark.read.schema(HASHTAG_COUNT_SCHEMA).parquet(batch_path(table, last)).where("hashtag IS NOT NULL"))
    shown.createOrReplaceGlobalTempView(view)
    occ = posts.select(window_start("ts", window_seconds).alias("window_start"),
                       F.explode(F.concat(hashtags_of("text"), F.array(F.lit(None).cast("string")))).alias("hashtag"))
    counts = occ.groupBy("window_start", "hashtag").agg(F.count(F.lit(1)).alias("count"))
    return (_writer(counts, "latest_window", checkpoint, bounded, interval, "update")
            .foreachBatch(latest_publisher(table, view)).start())


def latest_window_sql(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET,
                      view: str = LATEST_WINDOW_VIEW) -> DataFrame:
    """Run the stream bounded, then answer SQL over the published latest window."""
    p = load_preset(spark, base, preset)
    root = fresh_dir(spark, "latest_window")
    run(start_latest_window(_feed(spark, base), f"{root}/latest", f"{root}/checkpoint", p.window_seconds,
                            view, bounded=True))
    return spark.sql(f"SELECT window_start, hashtag, count FROM global_temp.{view}")


# ------------------------------------------------------------- mentions

def mention_writer(table: str, entities: Sequence[Entity], windowed: bool = True, compact_every: int = DEFAULT_COMPACT_EVERY):
    """``foreachBatch`` function turning per-window entity sums into keyed rows."""
    upsert = keyed_upsert(table, ["window_start", "entity"] if windowed else ["entity"], ["mentions", "other_tokens"], compact_every)
    return lambda batch, batch_id: upsert(M.unpivot_sums(batch, entities), batch_id)


def start_mention_counts(lines: DataFrame, entities: Sequence[Entity], table: str, checkpoint: str,
                         window_seconds: int | None, bounded: bool = False,
                         interval: str = "1 second", name: str = "mention_counts",
                         watermark_seconds: int | None = None,
                         compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Mention counts of every entity in one pass, windowed or running, upserted by key.

    With ``watermark_seconds`` (windowed counts only) window state is dropped
    once the watermark passes it, and lines for such windows no longer count.
    """
    posts = ingest.valid_posts(lines)
    if watermark_seconds is not None:
        posts = posts.withWatermark("ts", f"{watermark_seconds} seconds")
    sums = M.window_sums(posts, entities, window_seconds)
    return (_writer(sums, name, checkpoint, bounded, interval, "update")
            .foreachBatch(mention_writer(table, entities, window_seconds is not None, compact_every)).start())


MENTION_SCHEMA = "window_start TIMESTAMP, entity STRING, mentions BIGINT, other_tokens BIGINT"


def read_mention_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, ["window_start", "entity"], ["mentions", "other_tokens"], MENTION_SCHEMA)


def stream_party_mentions(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Party mentions and hashtag counts as two queries on one feed source, run together."""
    p = load_preset(spark, base, preset)
    root = fresh_dir(spark, "stream_party_mentions")
    feed = _feed(spark, base)
    mentions = start_mention_counts(feed, load_entities(spark, base, "party"), f"{root}/mentions",
                                    f"{root}/checkpoint-mentions", p.window_seconds, bounded=True,
                                    name="party_mentions")
    hashtags = start_hashtag_counts(feed, f"{root}/hashtags", f"{root}/checkpoint-hashtags",
                                    p.window_seconds, bounded=True)
    run(mentions)
    run(hashtags)
    return read_mention_counts(spark, f"{root}/mentions")


def stream_candidate_mentions(spark: SparkSession, base: str, preset: str = "script") -> DataFrame:
    """Candidate mentions per window of the script preset, streamed."""
    p = load_preset(spark, base, preset)
    root = fresh_dir(spark, "stream_candidate_mentions")
    run(start_mention_counts(_feed(spark, base), load_entities(spark, base, "candidate"), f"{root}/mentions",
                             f"{root}/checkpoint", p.window_seconds, bounded=True, name="candidate_mentions"))
    return read_mention_counts(spark, f"{root}/mentions")


def stream_mention_running_totals(spark: SparkSession, base: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Running mention totals per entity of the preset's kind, streamed without windows."""
    p = load_preset(spark, base, preset)
    ents = load_entities(spark, base, p.entity_kind)
    root = fresh_dir(spark, "stream_mention_totals")
    run(start_mention_counts(_feed(spark, base), ents, f"{root}/totals", f"{root}/checkpoint", None,
                             bounded=True, name="mention_totals"))
    got = read_keyed(spark, f"{root}/totals", ["entity"], ["mentions"], "entity STRING, mentions BIGINT")
    every = spark.createDataFrame([(e.entity,) for e in ents], "entity STRING")
    return every.join(got, "entity", "left").select("entity", F.coalesce("mentions", F.lit(0)).cast("bigint")
                                                     .alias("mentions"))


# ----------------------------------------------------------- ingest, relay

def start_quarantine(lines: DataFrame, path: str, checkpoint: str, bounded: bool = False,
                     interval: str = "1 second") -> StreamingQuery:
    """Rejected lines with their reason, appended to a quarantine table (file sink)."""
    rejected = ingest.rejected_lines(lines).select("line_no", "status", "value")
    return (_writer(rejected, "quarantine", checkpoint, bounded, interval, "append")
            .format("parquet").option("path", path).start())


def stream_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Bounded run routing rejected feed lines to quarantine."""
    root = fresh_dir(spark, "stream_quarantine")
    run(start_quarantine(_feed(spark, base), f"{root}/quarantine", f"{root}/checkpoint", bounded=True))
    return spark.read.schema("line_no BIGINT, status STRING, value STRING").parquet(f"{root}/quarantine")


def start_keyword_filter(lines: DataFrame, keyword_list: Sequence[str], path: str, checkpoint: str,
                         bounded: bool = False, interval: str = "1 second") -> StreamingQuery:
    """Tracked valid posts appended to a posts table, exactly once per line."""
    posts = keywords.track(ingest.valid_posts(lines), keyword_list)
    return (_writer(posts.select("line_no", "id", "ts", "text", "followers"), "keyword_filter", checkpoint,
                    bounded, interval, "append")
            .format("parquet").option("path", path).start())


def stream_keyword_filter(spark: SparkSession, base: str, preset: str = "script") -> DataFrame:
    """Bounded run of the subscription filter into a posts table."""
    kw = load_preset(spark, base, preset).keywords
    root = fresh_dir(spark, "stream_keyword_filter")
    run(start_keyword_filter(_feed(spark, base), kw, f"{root}/posts", f"{root}/checkpoint", bounded=True))
    return spark.read.schema("line_no BIGINT, id BIGINT, ts TIMESTAMP, text STRING, followers BIGINT") \
        .parquet(f"{root}/posts")


def ingest_writer(posts_table: str, quarantine_table: str):
    """``foreachBatch`` function writing valid posts and rejected lines per batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            valid = batch.where(F.col("status") == VALID)
            write_batch(valid.drop("value"), posts_table, batch_id)
            rejected = batch.where(F.col("status") != VALID).select(
                "line_no", "arrived_at", "status", "value",
                F.when(F.col("status") != MALFORMED, F.col("id")).alias("id"),
                F.when(F.col("status") != MALFORMED, F.col("ts")).alias("ts"))
            write_batch(rejected, quarantine_table, batch_id)
        finally:
            batch.unpersist()
    return write


def start_ingest(lines: DataFrame, posts_table: str, quarantine_table: str, checkpoint: str,
                 bounded: bool = False, interval: str = "1 second") -> StreamingQuery:
    """Validate every line; valid posts and quarantined rejects go to their own tables."""
    classified = ingest.classify_lines(lines)
    return (_writer(classified, "feed_ingest", checkpoint, bounded, interval, "append")
            .foreachBatch(ingest_writer(posts_table, quarantine_table)).start())


def feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Bounded ingest run; every line once with its status, parsed fields for non-malformed lines."""
    root = fresh_dir(spark, "feed_ingest")
    run(start_ingest(_feed(spark, base), f"{root}/posts", f"{root}/quarantine", f"{root}/checkpoint",
                     bounded=True))
    posts = spark.read.parquet(f"{root}/posts").select("line_no", "status", "id", "ts", "text")
    rejects = spark.read.parquet(f"{root}/quarantine").select(
        "line_no", "status", "id", "ts", F.lit(None).cast("string").alias("text"))
    return posts.unionByName(rejects)


def relay_writer(relay_folder: str, index_table: str):
    """``foreachBatch`` function forwarding valid lines unchanged to a text folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.select("value"), relay_folder, batch_id, fmt="text", lineSep="\n")
            write_batch(batch.select("line_no", "value"), index_table, batch_id)
        finally:
            batch.unpersist()
    return write


def start_relay(lines: DataFrame, relay_folder: str, index_table: str, checkpoint: str,
                bounded: bool = False, interval: str = "1 second") -> StreamingQuery:
    """Forward every valid line, byte for byte, to a text sink."""
    valid = ingest.valid_posts(lines).select("line_no", "value")
    return (_writer(valid, "feed_relay", checkpoint, bounded, interval, "append")
            .foreachBatch(relay_writer(relay_folder, index_table)).start())


def feed_relay(spark: SparkSession, base: str) -> DataFrame:
    """Bounded relay run; returns the relayed lines with their arrival numbers."""
    root = fresh_dir(spark, "feed_relay")
    run(start_relay(_feed(spark, base), f"{root}/relay", f"{root}/relayed", f"{root}/checkpoint", bounded=True))
    return spark.read.parquet(f"{root}/relayed").select("line_no", "value")


def console_writer(table: str, rows: int):
    """``foreachBatch`` function printing each batch's first rows and keeping them."""
    def show(batch: DataFrame, batch_id: int) -> None:
        first = batch.orderBy("line_no").limit(rows)
        first.persist()
        try:
            first.show(rows, truncate=80)
            write_batch(first, table, batch_id)
        finally:
            first.unpersist()
    return show


def start_console_preview(lines: DataFrame, table: str, checkpoint: str, rows: int = 10,
                          bounded: bool = False, interval: str = "1 second") -> StreamingQuery:
    """Print the first valid posts of every micro-batch while the stream runs."""
    posts = ingest.valid_posts(lines).select("line_no", "text", "hashtags")
    return (_writer(posts, "console_preview", checkpoint, bounded, interval, "append")
            .foreachBatch(console_writer(table, rows)).start())


def stream_console_preview(spark: SparkSession, base: str) -> DataFrame:
    """Bounded preview run; returns what was printed, with its batch id."""
    root = fresh_dir(spark, "stream_console_preview")
    run(start_console_preview(_feed(spark, base), f"{root}/preview", f"{root}/checkpoint", bounded=True))
    return spark.read.parquet(f"{root}/preview")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table holds a file or folder yet."""
    return bool(matching_paths(spark, f"{path}/[!_.]*"))


# ------------------------------------------------------------ live receiver

def start_live_receiver(spark: SparkSession, lines: DataFrame, base: str, out: str, preset: str = DEFAULT_PRESET,
                        bounded: bool = False, interval: str = "1 second") -> list[StreamingQuery]:
    """Start a preset's live analyses on one feed source; returns the running queries.

    Under ``out``: per-window hashtag counts with the preset's top-k table
    (``counts``, ``top``), mention counts for the preset's entity kind
    (``mentions``), and the latest window's hashtags published as the global
    temporary view ``latest_<preset>``. Each query has its own checkpoint.
    """
    p = load_preset(spark, base, preset)
    ents = load_entities(spark, base, p.entity_kind)
    return [
        start_top_hashtags(lines, f"{out}/counts", f"{out}/top", f"{out}/checkpoints/top", p.window_seconds,
                           p.top_k, bounded=bounded, interval=interval),
        start_mention_counts(lines, ents, f"{out}/mentions", f"{out}/checkpoints/mentions", p.window_seconds,
                             bounded=bounded, interval=interval, name=f"{preset}_mentions"),
        start_latest_window(lines, f"{out}/latest", f"{out}/checkpoints/latest", p.window_seconds,
                            view=f"latest_{preset}", bounded=bounded, interval=interval),
    ]
