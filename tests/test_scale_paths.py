"""Distributed code paths that small inputs would not reach on their own."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from chirpstat.operators import ingest, lateness
from chirpstat.operators.hashtags import leaderboard
from chirpstat.operators.ranking import global_rank
from chirpstat.plans import archive, feed, feed_sql as S
from chirpstat.streaming import jobs
from chirpstat.streaming.io import run, text_feed_stream
from conftest import assert_same_rows, data_dir, duck_for


def test_global_rank_over_many_partitions_matches_a_sort(spark):
    rng = random.Random(7)
    # Skewed counts: a third of the keys share count 1, a few are hot.
    rows = [(f"#k{i}", rng.choice([1, 1, 1, 2, 3, 50, 1000])) for i in range(5000)]
    df = spark.createDataFrame(rows, "hashtag STRING, count BIGINT").repartition(13)
    got = {r.hashtag: r["rank"] for r in leaderboard(df).collect()}
    want = {h: i + 1 for i, (h, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0].encode("utf-8"))))}
    assert got == want


def test_global_rank_is_dense_and_unique(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20011).alias("v"))
    ranked = global_rank(df, [F.col("v").asc()]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 20001))
    assert all(a.v < b.v for a, b in zip(sorted(ranked, key=lambda r: r["rank"]),
                                         sorted(ranked, key=lambda r: r["rank"])[1:]))


def test_late_lines_prefix_scan_across_many_buckets(spark):
    base = data_dir("sf0.01")
    posts = feed.feed_posts(spark, base)
    got = lateness.late_lines(posts, 60, bucket_lines=37).collect()
    assert_same_rows(got, duck_for(base).execute(S.LATE_LINES_SQL).fetchall(), "late lines, small buckets")


def test_archive_replay_round_trip(spark):
    base = data_dir("sf0.01")
    replay = archive.archive_replay_lines(spark, base)
    assert replay.agg(F.min("line_no"), F.max("line_no"), F.count("*")).first() == (1, replay.count(), replay.count())
    classified = ingest.classify_lines(replay)
    assert classified.where(F.col("status") != "valid").count() == 0
    ordered = [r.ts for r in classified.orderBy("line_no").select("ts").collect()]
    assert ordered == sorted(ordered)
    from chirpstat.operators import hashtags as H
    via_replay = H.count_per_window(ingest.valid_posts(replay), 300).collect()
    assert_same_rows(via_replay, archive.archive_hashtag_counts(spark, base).collect(), "replay counts")


def test_backfill_rerun_is_idempotent_and_keeps_other_dates(spark, scratch):
    base = data_dir("sf0.01")
    out = os.path.join(scratch, "backfill")
    archive.write_window_counts(spark.createDataFrame(
        [("2020-01-01 00:00:00", "#old", 5)], "window_start STRING, hashtag STRING, count BIGINT")
        .withColumn("window_start", F.to_timestamp("window_start")), out)
    first = archive.archive_backfill(spark, base, out).collect()
    second = archive.archive_backfill(spark, base, out).collect()
    assert_same_rows(first, second, "rerun")
    assert ("#old", 5) in {(r.hashtag, r["count"]) for r in second}
    fresh = archive.archive_hashtag_counts(spark, base).collect()
    assert len(second) == len(fresh) + 1


def test_carried_totals_swap_to_a_new_snapshot(spark, scratch):
    base = data_dir("sf0.001")
    root = os.path.join(scratch, "carried")
    one = archive.merge_carried_totals(spark, base, root, view="carried_test")
    two = archive.merge_carried_totals(spark, base, root, view="carried_test")
    assert len([d for d in os.listdir(root) if d.startswith("snapshot=")]) == 2
    assert_same_rows(one.collect(), two.collect(), "same inputs, same totals")


def test_relay_text_sink_reads_back_byte_for_byte(spark, scratch):
    base = data_dir("sf0.01")
    relayed = jobs.feed_relay(spark, base)
    root = os.path.join(scratch, "relay-read")
    os.makedirs(root)
    texts = relayed.select("value")
    texts.write.option("lineSep", "\n").text(os.path.join(root, "in"))
    q = run(text_feed_stream(spark, os.path.join(root, "in")).writeStream.format("parquet")
            .option("path", os.path.join(root, "out")).option("checkpointLocation", os.path.join(root, "ck"))
            .trigger(availableNow=True).start())
    assert q is not None
    back = spark.read.parquet(os.path.join(root, "out")).select("value")
    assert sorted(r.value for r in back.collect()) == sorted(r.value for r in texts.collect())
    assert any(r.value.endswith("\r") for r in back.collect())


def test_console_preview_keeps_first_rows_per_batch(spark):
    base = data_dir("sf0.001")
    shown = jobs.stream_console_preview(spark, base).collect()
    assert 0 < len(shown) <= 10
    assert [r.line_no for r in shown] == sorted(r.line_no for r in shown)


def test_validate_records_keeps_a_quarantine(spark, scratch):
    base = data_dir("sf0.01")
    out = os.path.join(scratch, "line_status")
    statuses = feed.validate_records(spark, base, out=out)
    rejected = feed.quarantine(spark, out)
    assert rejected.count() == statuses.where(F.col("status") != "valid").count() > 0
    assert rejected.where(F.col("value").isNull()).count() == 0
    assert spark.read.parquet(out).where("status = 'valid' AND value IS NOT NULL").count() == 0


def test_leaderboard_cut_and_report_order(spark, scratch):
    from chirpstat.operators import hashtags as H
    base = data_dir("sf0.01")
    top = feed.hashtag_leaderboard(spark, base, os.path.join(scratch, "lb10"), top_n=10).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert all(a["count"] >= b["count"] for a, b in zip(top, top[1:]))
    ordered = H.report_order(feed.hashtag_counts(spark, base)).collect()
    keys = [(r.window_start, -r["count"], r.hashtag) for r in ordered]
    assert keys == sorted(keys)
