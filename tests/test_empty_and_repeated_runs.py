"""Jobs on tables without rows or hashtags, and jobs that replace what an earlier run wrote."""

from __future__ import annotations

import datetime as dt
import inspect
import tempfile

import pytest
from pyspark.sql import functions as F

from chirpstat.__main__ import available_jobs
from chirpstat.plans import archive
from conftest import data_dir

HASHTAGS = "#[^ ]*"


def _copied(spark, tables: dict) -> str:
    """A new folder with the small tables as they are and other versions of the large ones."""
    base = tempfile.mkdtemp(prefix="chirpstat-test-")
    for name in ("feed_lines", "tweets", "watch_entities", "run_presets", "prior_hashtag_totals"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        tables.get(name, lambda t: t)(table).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.fixture(scope="module")
def bases(spark):
    none = lambda t: t.limit(0)
    plain = lambda column: lambda t: t.withColumn(column, F.regexp_replace(column, HASHTAGS, "x"))
    return {"empty": _copied(spark, {"feed_lines": none, "tweets": none}),
            "no hashtags": _copied(spark, {"feed_lines": plain("value"), "tweets": plain("text")})}


@pytest.mark.parametrize("kind", ["empty", "no hashtags"])
@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_jobs_without_posts_or_hashtags(spark, bases, name, kind):
    job = available_jobs()[name]
    required = [p for p in inspect.signature(job).parameters.values() if p.default is p.empty]
    if len(required) > 2:
        pytest.skip("takes more than a folder")
    rows = job(spark, bases[kind]).collect()
    if kind == "no hashtags" and name in ("hashtag_counts", "stream_top_hashtags", "latest_window_sql", "archive_backfill"):
        assert rows == []


def test_backfill_clears_windows_that_lost_their_hashtags(spark):
    out = tempfile.mkdtemp(prefix="chirpstat-test-") + "/windows"
    at = [dt.datetime(2026, 3, day, hour) for day, hour in ((7, 10), (7, 11), (8, 10), (9, 10))]
    frame = lambda rows: spark.createDataFrame(rows, "window_start TIMESTAMP, hashtag STRING, count BIGINT")
    archive.write_window_counts(frame([(t, "#a", 1) for t in at]), out)
    archive.write_window_counts(frame([(at[0], "#b", 2)]), out, (at[0], at[2]))
    rows = {tuple(r) for r in archive.read_window_counts(spark, out).collect()}
    assert rows == {(at[0], "#b", 2), (at[3], "#a", 1)}


def test_another_session_reads_the_newest_complete_totals(spark):
    root = tempfile.mkdtemp(prefix="chirpstat-test-")
    assert archive.latest_snapshot(spark, root) is None
    for n in (1, 2):
        archive.publish_snapshot(spark.sql(f"SELECT '#a' AS hashtag, {n} AS count"), root, "snapshot_test")
    # Made up for the test: a newer snapshot whose writing was cut off.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/snapshot={1 << 62}")
    assert archive.latest_snapshot(spark.newSession(), root).first()["count"] == 2
