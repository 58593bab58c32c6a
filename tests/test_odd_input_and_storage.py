"""Broken lines, unnumbered text lines, shared storage and partial rewrites."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from chirpstat.operators import ingest, sketches
from chirpstat.plans.archive import write_window_counts
from chirpstat.streaming import jobs
from chirpstat.streaming.io import SNAPSHOTS, batch_path, read_keyed, run, text_feed_stream

GOOD = '{"id": 1, "text": "#a hola", "timestamp_ms": "1772900000000"}'
DATED = '{"id": 2, "text": "#b", "created_at": "%s"}'

# Lines made up for the test, many of them deliberately broken, with their status.
LINES = {
    GOOD: "valid", GOOD + "\r": "valid", DATED % "Sat Mar 07 20:00:00 +0000 2026": "valid",
    GOOD + " " + GOOD: "malformed", GOOD + "," + GOOD: "malformed", GOOD + " xyz": "malformed", GOOD + "}": "malformed",
    GOOD + "]}": "malformed", GOOD + "]} xyz": "malformed", GOOD + '],"x":[{}': "malformed", GOOD + '],"posts":[' + GOOD: "malformed",
    GOOD.replace('"', "'"): "malformed", "": "malformed", " ": "malformed", "null": "malformed", "[1]": "malformed",
    GOOD.replace("0000000\"", "0000000\u2028\""): "missing_time", GOOD.replace("0000000\"", "0000000\u0085\""): "missing_time",
    GOOD.replace("0000000\"", "0000000\\n\""): "missing_time", GOOD.replace("#a hola", "5").replace('"5"', "5"): "valid",
    DATED % "Sat Mar 07 20:00:00 +0000 +999999": "missing_time", DATED % "Sat Mar 07 20:00:00 +0200 2026": "missing_time",
    DATED % "Xxx Mar 07 20:00:00 +0000 2026": "missing_time", '{"text": null, "timestamp_ms": "1772900000000"}': "missing_text",
}


def test_every_broken_line_has_its_status(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], "value STRING")
    assert {r.value: r.status for r in ingest.classify_lines(lines).collect()} == LINES


def test_numbers_as_text_keep_their_digits(spark):
    digits = "123456789012345678901234567890123456789012"
    lines = spark.createDataFrame([(GOOD.replace('"#a hola"', digits),)], "value STRING")
    assert ingest.valid_posts(lines).first().text == digits


def test_jobs_run_on_text_lines(spark):
    root = tempfile.mkdtemp(prefix="chirpstat-test-")
    os.mkdir(f"{root}/in")
    with open(f"{root}/in/a.txt", "w", encoding="utf-8") as out:
        out.write("\n".join([GOOD, "broken", DATED % "Sat Mar 07 20:00:00 +0000 2026"]))
    lines = text_feed_stream(spark, f"{root}/in")
    run(jobs.start_relay(lines, f"{root}/relay", f"{root}/relayed", f"{root}/c1", bounded=True))
    run(jobs.start_ingest(lines, f"{root}/posts", f"{root}/rejects", f"{root}/c2", bounded=True))
    run(jobs.start_console_preview(lines, f"{root}/preview", f"{root}/c3", bounded=True))
    assert spark.read.text(f"{root}/relay").count() == spark.read.parquet(f"{root}/preview").count() == 2
    assert [r.status for r in spark.read.parquet(f"{root}/rejects").collect()] == ["malformed"]


@pytest.fixture
def shared_store(spark):
    """A folder reached through a default file system that is not the local disk."""
    conf, folder = spark.sparkContext._jsc.hadoopConfiguration(), tempfile.mkdtemp(prefix="chirpstat-test-")
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.shared.link./store", f"file://{folder}")
    conf.set("fs.defaultFS", "viewfs://shared/")
    yield "/store"
    conf.set("fs.defaultFS", before)


def test_keyed_table_on_shared_storage(spark, shared_store):
    table = f"{shared_store}/counts"
    spark.sql("SELECT 'a' AS k, 1 AS v").write.parquet(batch_path(table, 0))
    spark.sql("SELECT 'b' AS k, 2 AS v").write.parquet(batch_path(table, 1))
    # A snapshot that was never finished has no success marker and does not count.
    spark.sql("SELECT 'a' AS k, 9 AS v").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table}/{SNAPSHOTS}/upto=1")
    assert {tuple(r) for r in read_keyed(spark, table, ["k"], ["v"]).collect()} == {("a", 1), ("b", 2)}
    assert jobs._exists(spark, table) and not jobs._exists(spark, f"{shared_store}/none")


def test_backfill_replaces_only_its_windows(spark):
    path = tempfile.mkdtemp(prefix="chirpstat-test-") + "/windows"
    at = [dt.datetime(2026, 3, day, hour) for day, hour in ((7, 10), (7, 11), (8, 10))]
    frame = lambda rows: spark.createDataFrame(rows, "window_start TIMESTAMP, hashtag STRING, count BIGINT")
    write_window_counts(frame([(t, "#a", 1) for t in at]), path)
    write_window_counts(frame([(at[1], "#b", 5)]), path)
    rows = spark.read.parquet(path).select("window_start", "hashtag", "count").collect()
    assert {tuple(r) for r in rows} == {(at[0], "#a", 1), (at[1], "#b", 5), (at[2], "#a", 1)}


def test_distinct_counts_of_many_small_windows(spark):
    tags = spark.range(20_000 * 12).selectExpr("id DIV 12 AS window_start", "concat('#', id) AS hashtag")
    assert sketches.distinct_per_window(tags).where("abs(distinct_hashtags - 12) > 0.6").count() == 0
