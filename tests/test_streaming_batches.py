"""Streams split into many micro-batches, and restarted, give the batch answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chirpstat.plans import feed
from chirpstat.sources.settings import load_entities, load_preset
from chirpstat.sources.tables import read_feed
from chirpstat.streaming import jobs
from chirpstat.streaming.io import feed_stream, run
from conftest import assert_same_rows, data_dir


def spool(spark, base, folder, parts, first=0, last=None):
    """Write feed lines as one file per line-number range, oldest first."""
    lines = read_feed(spark, base)
    top = lines.agg(F.max("line_no")).first()[0]
    step = top // parts + 1
    for i in range(first, parts if last is None else last):
        chunk = lines.where((F.col("line_no") > i * step) & (F.col("line_no") <= (i + 1) * step))
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={i:04d}"))


def test_many_batches_equal_batch_counts(spark, scratch):
    base = data_dir("sf0.01")
    root = os.path.join(scratch, "many")
    spool(spark, base, f"{root}/in", parts=6)
    p = load_preset(spark, base, "notebook")
    q = run(jobs.start_hashtag_counts(feed_stream(spark, f"{root}/in", 1), f"{root}/counts",
                                      f"{root}/ck", p.window_seconds, bounded=True))
    assert sum(1 for x in q.recentProgress if x["numInputRows"] > 0) >= 6
    got = jobs.read_hashtag_counts(spark, f"{root}/counts").collect()
    assert_same_rows(got, feed.hashtag_counts(spark, base).collect(), "many batches")


def test_many_batches_mentions_and_top(spark, scratch):
    base = data_dir("sf0.01")
    root = os.path.join(scratch, "many2")
    spool(spark, base, f"{root}/in", parts=5)
    p = load_preset(spark, base, "notebook")
    ents = load_entities(spark, base, "party")
    run(jobs.start_mention_counts(feed_stream(spark, f"{root}/in", 1), ents, f"{root}/m", f"{root}/ck1",
                                  p.window_seconds, bounded=True))
    assert_same_rows(jobs.read_mention_counts(spark, f"{root}/m").collect(),
                     feed.party_mentions(spark, base).collect(), "mentions")
    run(jobs.start_top_hashtags(feed_stream(spark, f"{root}/in", 1), f"{root}/c", f"{root}/top", f"{root}/ck2",
                                p.window_seconds, p.top_k, bounded=True))
    top = jobs.read_top_hashtags(spark, f"{root}/top")
    assert_same_rows(top.collect(), feed.top_hashtags(spark, base).collect(), "top")


def test_restart_continues_without_loss_or_double_count(spark, scratch):
    base = data_dir("sf0.01")
    root = os.path.join(scratch, "restart")
    p = load_preset(spark, base, "notebook")
    spool(spark, base, f"{root}/in", parts=4, last=2)
    run(jobs.start_hashtag_counts(feed_stream(spark, f"{root}/in", 1), f"{root}/counts", f"{root}/ck",
                                  p.window_seconds, bounded=True))
    run(jobs.start_running_totals(feed_stream(spark, f"{root}/in", 1), f"{root}/totals", f"{root}/ck2",
                                  bounded=True))
    spool(spark, base, f"{root}/in", parts=4, first=2)
    run(jobs.start_hashtag_counts(feed_stream(spark, f"{root}/in", 1), f"{root}/counts", f"{root}/ck",
                                  p.window_seconds, bounded=True))
    run(jobs.start_running_totals(feed_stream(spark, f"{root}/in", 1), f"{root}/totals", f"{root}/ck2",
                                  bounded=True))
    assert_same_rows(jobs.read_hashtag_counts(spark, f"{root}/counts").collect(),
                     feed.hashtag_counts(spark, base).collect(), "restarted counts")
    totals = jobs.read_keyed(spark, f"{root}/totals", ["hashtag"], ["count"]).collect()
    want = feed.hashtag_leaderboard(spark, base, os.path.join(scratch, "lb")).select("hashtag", "count")
    assert_same_rows(totals, want.collect(), "restarted totals")


def test_replayed_batch_changes_nothing(spark, scratch):
    """Running a finished stream again from its checkpoint adds nothing."""
    base = data_dir("sf0.001")
    root = os.path.join(scratch, "replay")
    p = load_preset(spark, base, "notebook")
    for _ in range(2):
        run(jobs.start_hashtag_counts(feed_stream(spark, os.path.join(base, "feed_lines.parquet")),
                                      f"{root}/counts", f"{root}/ck", p.window_seconds, bounded=True))
    assert_same_rows(jobs.read_hashtag_counts(spark, f"{root}/counts").collect(),
                     feed.hashtag_counts(spark, base).collect(), "replayed")


def test_compacted_log_reads_the_same(spark, scratch):
    """Snapshots every two batches: reads start from the newest one and agree with batch counts."""
    base = data_dir("sf0.01")
    root = os.path.join(scratch, "compact")
    spool(spark, base, f"{root}/in", parts=7)
    p = load_preset(spark, base, "notebook")
    run(jobs.start_hashtag_counts(feed_stream(spark, f"{root}/in", 1), f"{root}/counts", f"{root}/ck",
                                  p.window_seconds, bounded=True, compact_every=2))
    assert sorted(os.listdir(f"{root}/counts/_compacted"))[-1] == "upto=6"
    got = jobs.read_hashtag_counts(spark, f"{root}/counts").collect()
    assert_same_rows(got, feed.hashtag_counts(spark, base).collect(), "compacted")


def test_latest_window_publisher_over_many_batches(spark, scratch):
    from chirpstat.plans import feed_sql as S
    from conftest import duck_for
    base = data_dir("sf0.01")
    root = os.path.join(scratch, "latest")
    spool(spark, base, f"{root}/in", parts=6)
    p = load_preset(spark, base, "notebook")
    run(jobs.start_latest_window(feed_stream(spark, f"{root}/in", 1), f"{root}/latest", f"{root}/ck",
                                 p.window_seconds, view="latest_many", bounded=True))
    got = spark.sql("SELECT window_start, hashtag, count FROM global_temp.latest_many").collect()
    assert_same_rows(got, duck_for(base).execute(S.LATEST_WINDOW_SQL).fetchall(), "latest window")


def test_ingest_and_relay_across_a_restart(spark, scratch):
    from chirpstat.plans import feed_sql as S
    from conftest import duck_for
    base = data_dir("sf0.01")
    root = os.path.join(scratch, "ingest")
    spool(spark, base, f"{root}/in", parts=4, last=2)
    for _ in range(2):
        run(jobs.start_ingest(feed_stream(spark, f"{root}/in", 1), f"{root}/posts", f"{root}/quarantine",
                              f"{root}/ck", bounded=True))
        run(jobs.start_relay(feed_stream(spark, f"{root}/in", 1), f"{root}/relay", f"{root}/relayed",
                             f"{root}/ck2", bounded=True))
        spool(spark, base, f"{root}/in", parts=4, first=2)
    posts = spark.read.parquet(f"{root}/posts").select("line_no", "status", "id", "ts", "text")
    rejects = spark.read.parquet(f"{root}/quarantine").select("line_no", "status", "id", "ts")
    got = posts.unionByName(rejects, allowMissingColumns=True).collect()
    assert_same_rows(got, duck_for(base).execute(S.FEED_INGEST_SQL).fetchall(), "ingest")
    relayed = spark.read.parquet(f"{root}/relayed").select("line_no", "value").collect()
    assert_same_rows(relayed, duck_for(base).execute(S.FEED_RELAY_SQL).fetchall(), "relay")
    texts = spark.read.option("lineSep", "\n").text(f"{root}/relay").count()
    assert texts == len(relayed)


def test_arrival_time_stream_equals_batch(spark, scratch):
    base = data_dir("sf0.01")
    root = os.path.join(scratch, "arrival")
    spool(spark, base, f"{root}/in", parts=3)
    run(jobs.start_hashtag_counts(feed_stream(spark, f"{root}/in", 1), f"{root}/counts", f"{root}/ck", 300,
                                  bounded=True, arrival_time=True))
    assert_same_rows(jobs.read_hashtag_counts(spark, f"{root}/counts").collect(),
                     feed.arrival_time_hashtag_counts(spark, base).collect(), "arrival time")


def test_windowed_append_emits_exactly_the_closed_windows(spark):
    """One micro-batch: nothing is late yet, and every window ending by the final watermark is emitted."""
    base = data_dir("sf0.01")
    p = load_preset(spark, base, "notebook")
    got = jobs.stream_windowed_append(spark, base).collect()
    posts = feed.feed_posts(spark, base)
    watermark = posts.agg(F.max("ts")).first()[0].timestamp() - p.watermark_seconds
    counts = feed.hashtag_counts(spark, base)
    closed = counts.where(F.unix_seconds("window_start") + p.window_seconds <= F.lit(watermark)).collect()
    assert_same_rows(got, closed, "closed windows")
    assert len(closed) < counts.count()


def test_console_preview_of_one_batch_is_the_feed_preview(spark):
    base = data_dir("sf0.01")
    shown = jobs.stream_console_preview(spark, base).select("line_no", "text", "hashtags").collect()
    assert_same_rows(shown, feed.preview_posts(spark, base).collect(), "preview")


def test_streamed_mention_totals_equal_the_batch_totals(spark, scratch):
    from chirpstat.operators import mentions as M
    base = data_dir("sf0.01")
    root = os.path.join(scratch, "mention-totals")
    spool(spark, base, f"{root}/in", parts=4)
    ents = load_entities(spark, base, "party")
    run(jobs.start_mention_counts(feed_stream(spark, f"{root}/in", 1), ents, f"{root}/t", f"{root}/ck", None,
                                  bounded=True))
    got = jobs.read_keyed(spark, f"{root}/t", ["entity"], ["mentions"]).collect()
    want = M.total_per_entity(feed.feed_posts(spark, base), ents).collect()
    assert_same_rows(got, want, "mention totals")
    assert len(want) == len(ents)


def test_latest_window_publisher_resumes_after_a_restart(spark, scratch):
    from chirpstat.plans import feed_sql as S
    from conftest import duck_for
    base = data_dir("sf0.01")
    root = os.path.join(scratch, "latest-restart")
    p = load_preset(spark, base, "notebook")
    spool(spark, base, f"{root}/in", parts=4, last=3)
    run(jobs.start_latest_window(feed_stream(spark, f"{root}/in", 1), f"{root}/latest", f"{root}/ck",
                                 p.window_seconds, view="latest_restart", bounded=True))
    spool(spark, base, f"{root}/in", parts=4, first=3)
    run(jobs.start_latest_window(feed_stream(spark, f"{root}/in", 1), f"{root}/latest", f"{root}/ck",
                                 p.window_seconds, view="latest_restart", bounded=True))
    got = spark.sql("SELECT window_start, hashtag, count FROM global_temp.latest_restart").collect()
    assert_same_rows(got, duck_for(base).execute(S.LATEST_WINDOW_SQL).fetchall(), "latest after restart")


def test_live_receiver_runs_the_preset_analyses_on_one_source(spark, scratch):
    base = data_dir("sf0.01")
    root = os.path.join(scratch, "live")
    spool(spark, base, f"{root}/in", parts=3)
    for q in jobs.start_live_receiver(spark, feed_stream(spark, f"{root}/in", 1), base, f"{root}/out",
                                      preset="script", bounded=True):
        run(q)
    assert_same_rows(jobs.read_mention_counts(spark, f"{root}/out/mentions").collect(),
                     feed.candidate_mentions(spark, base, preset="script").collect(), "live mentions")
    top = jobs.read_top_hashtags(spark, f"{root}/out/top")
    assert_same_rows(top.collect(), feed.top_hashtags(spark, base, preset="script").collect(), "live top")
    assert spark.sql("SELECT count(*) FROM global_temp.latest_script").first()[0] >= 0
