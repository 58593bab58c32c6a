"""The live receiver: text lines in, reports out.

One query sorts the lines: it relays valid ones, sets rejected ones aside, stores the
posts that hold a tracked keyword and shows the first posts of every batch. The
other counts hashtags and mentions per window. A window closes once the watermark has passed
its end; its counts then leave the streaming state and stay in the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpstat.functions.posts import VALID
from chirpstat.operators import ingest, keywords, mentions, report
from chirpstat.plans.archive import latest_snapshot, publish_snapshot
from chirpstat.sources.settings import Entity, Preset, load_entities, load_preset
from chirpstat.streaming.io import DEFAULT_COMPACT_EVERY, keyed_upsert, line_stream, read_keyed, run, write_batch
from chirpstat.streaming.jobs import _writer

KEYS = ["window_start", "section", "name"]
PREVIEW_ROWS = 10


def text_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines of a folder of text files, or of a socket given as ``socket:host:port``.

    A carriage return, a line feed or both together end a line.
    """
    if source.startswith("socket:"):
        _, host, port = source.split(":")
        return line_stream(spark, "socket", host=host, port=port)
    return line_stream(spark, "text", source)


def line_sorter(spark: SparkSession, out: str, tracked: list[str] | tuple[str, ...]):
    """``foreachBatch`` function for classified lines, each batch in folders of its own under ``out``."""
    def sort(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            posts = batch.where(F.col("status") == VALID)
            write_batch(posts.select("value"), f"{out}/relay", batch_id, fmt="text")
            write_batch(batch.where(F.col("status") != VALID).select("status", "value"), f"{out}/quarantine", batch_id)
            write_batch(keywords.track(posts, tracked).select("id", "ts", "text", "followers"), f"{out}/posts", batch_id)
            posts.select("text", "hashtags").show(PREVIEW_ROWS, truncate=80)
        finally:
            batch.unpersist()
    return sort


def received_counts(spark: SparkSession, out: str) -> DataFrame:
    """``window_start, section, name, count`` of everything counted so far, open windows included.

    An entity without mentions has a row with 0 in every window with posts.
    """
    return read_keyed(spark, f"{out}/counts", KEYS, ["count"], report.COUNT_SCHEMA)


def publish_totals(spark: SparkSession, out: str, entities: list[Entity], window_seconds: int) -> None:
    """Store hashtag totals and the mentions of every entity summed from window to window."""
    counts = received_counts(spark, out)
    totals = counts.where(F.col("section") == report.HASHTAG).groupBy(F.col("name").alias("hashtag")).agg(F.sum("count").alias("count"))
    publish_snapshot(totals, f"{out}/hashtag_totals", "received_hashtag_totals")
    named = counts.where(F.col("section") == report.MENTION).select("window_start", F.col("name").alias("entity"), F.col("count").alias("mentions"))
    publish_snapshot(mentions.evolution(mentions.grid(named, entities, window_seconds)), f"{out}/mention_evolution", "received_mention_evolution")


def read_totals(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """The newest ``hashtag_totals`` or ``mention_evolution``, or None before the first are stored."""
    return latest_snapshot(spark, f"{out}/{name}")


def count_keeper(out: str, entities: list[Entity], window_seconds: int, view: str, compact_every: int):
    """``foreachBatch`` function storing changed counts and publishing the latest window as ``view``."""
    upsert = keyed_upsert(f"{out}/counts", KEYS, ["count"], compact_every)

    def keep(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert(batch, batch_id)
        counts = received_counts(spark, out)
        latest = counts.agg(F.max("window_start")).first()[0]
        (counts.where((F.col("window_start") == F.lit(latest)) & (F.col("count") > 0))).createOrReplaceGlobalTempView(view)
        if batch_id and batch_id % compact_every == 0:
            publish_totals(spark, out, entities, window_seconds)
    return keep


def start_receiver(lines: DataFrame, preset: Preset, entities: list[Entity], out: str, bounded: bool = False,
                   interval: str = "1 second", compact_every: int = DEFAULT_COMPACT_EVERY) -> list[StreamingQuery]:
    """Start sorting and counting ``lines``; returns the two running queries.

    Under ``out``: ``relay``, ``quarantine``, ``posts`` and ``counts``, and from time to time new
    ``hashtag_totals`` and ``mention_evolution``. The latest window is the global temporary view
    ``received_<preset>``. Started again with the same ``out``, both go on where they stopped.
    """
    spark, view = lines.sparkSession, f"received_{preset.name}"
    received_counts(spark, out).limit(0).createOrReplaceGlobalTempView(view)
    posts = ingest.valid_posts(lines).withWatermark("ts", f"{preset.watermark_seconds} seconds")
    counts = report.section_counts(posts, entities, preset.window_seconds)
    return [
        _writer(ingest.classify_lines(lines), "received_lines", f"{out}/checkpoints/lines", bounded, interval, "append")
        .foreachBatch(line_sorter(spark, out, preset.keywords)).start(),
        _writer(counts, "received_counts", f"{out}/checkpoints/counts", bounded, interval, "update")
        .foreachBatch(count_keeper(out, entities, preset.window_seconds, view, compact_every)).start(),
    ]


def receive(spark: SparkSession, base: str, source: str, out: str, preset: str = "notebook", bounded: bool = False) -> DataFrame:
    """Run the receiver with a preset of ``base`` until it is stopped or, if ``bounded``, the input is consumed.

    Returns what was counted at least once: ``window_start, section, name, count``.
    """
    p = load_preset(spark, base, preset)
    entities = load_entities(spark, base, p.entity_kind)
    for query in start_receiver(text_lines(spark, source), p, entities, out, bounded):
        run(query)
    publish_totals(spark, out, entities, p.window_seconds)
    return received_counts(spark, out).where(F.col("count") > 0)
