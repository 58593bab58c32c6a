"""The live receiver on text lines: nothing lost, nothing doubled, no state for closed windows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from chirpstat.__main__ import main
from chirpstat.plans import feed
from chirpstat.sources.settings import Entity, Preset
from chirpstat.streaming import receiver
from chirpstat.streaming.io import run
from conftest import data_dir


def _deliver(spark, base: str, folder: str, part: int, parts: int) -> None:
    lines = spark.read.parquet(f"{base}/feed_lines.parquet").orderBy("line_no").select("value").toPandas()["value"]
    step = -(-len(lines) // parts)
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{part}.txt", "w", encoding="utf-8", newline="") as out:
        out.writelines(line + "\n" for line in lines[part * step:(part + 1) * step])


def _counts(posts, base, spark) -> dict:
    """Counts by the batch operators, as the receiver names them."""
    p = feed.load_preset(spark, base, "notebook")
    tags = {(r.window_start, "hashtag", r.hashtag): r["count"] for r in feed.H.count_per_window(posts, p.window_seconds).collect()}
    parties = feed.M.count_per_window(posts, feed.load_entities(spark, base, "party"), p.window_seconds).collect()
    return tags | {(r.window_start, "mention", r.entity): r.mentions for r in parties if r.mentions}


def test_every_line_in_time_counts_once(spark):
    base, root = data_dir("sf0.01"), tempfile.mkdtemp(prefix="chirpstat-test-")
    for part in range(3):
        _deliver(spark, base, f"{root}/in", part, 3)
        assert main(["receive", "--base", base, "--source", f"{root}/in", "--out", f"{root}/out", "--once"]) == 0
    got = {tuple(r)[:3]: r["count"] for r in receiver.received_counts(spark, f"{root}/out").where("count > 0").collect()}
    posts = feed.feed_posts(spark, base)
    late = feed.late_lines(spark, base).select("line_no")
    most, least = _counts(posts, base, spark), _counts(posts.join(late, "line_no", "left_anti"), base, spark)
    assert least.keys() <= got.keys() <= most.keys()
    assert all(least.get(key, 0) <= n <= most[key] for key, n in got.items())

    statuses = {r.status: r["count"] for r in spark.read.parquet(f"{root}/out/quarantine").groupBy("status").count().collect()}
    assert statuses == {r.status: r.lines for r in feed.reject_summary(spark, base).where("status != 'valid'").collect()}
    relayed = [r.value for r in spark.read.text(f"{root}/out/relay").collect()]
    assert sorted(relayed) == sorted(r.value.rstrip("\r") for r in posts.select("value").collect())
    tracked = feed.track_keywords_notebook(spark, base).count()
    assert spark.read.parquet(f"{root}/out/posts").count() == tracked
    totals = {r.hashtag: r["count"] for r in receiver.read_totals(spark, f"{root}/out", "hashtag_totals").collect()}
    assert sum(totals.values()) == sum(n for (_, section, _), n in got.items() if section == "hashtag")
    latest = spark.table("global_temp.received_notebook")
    assert {r.window_start for r in latest.collect()} == {max(start for start, *_ in got)}
    evolution = receiver.read_totals(spark, f"{root}/out", "mention_evolution")
    last = evolution.groupBy("entity").agg(F.max("cumulative").alias("n")).collect()
    assert sum(r.n for r in last) == sum(n for (_, section, _), n in got.items() if section == "mention")


def test_state_holds_open_windows_only(spark):
    """Forty windows of made-up posts, one file each: the state never holds more than the last few."""
    root, entities = tempfile.mkdtemp(prefix="chirpstat-test-"), [Entity("ana", "party", ("ana",), "Ana")]
    preset = Preset("brief", 60, 60, None, 5, "party", ("ana",), 120)
    os.mkdir(f"{root}/in")
    for n in range(40):
        ms = int(dt.datetime(2026, 3, 7, 12, n, 5, tzinfo=dt.timezone.utc).timestamp() * 1000)
        with open(f"{root}/in/{n:02d}.txt", "w", encoding="utf-8") as out:
            out.write("\r\n".join(json.dumps({"id": n * 10 + i, "text": f"#t{i} ana", "timestamp_ms": str(ms)}) for i in range(5)))
        os.utime(f"{root}/in/{n:02d}.txt", (1_700_000_000 + n, 1_700_000_000 + n))
    lines = receiver.line_stream(spark, "text", f"{root}/in", maxFilesPerTrigger="4")
    queries = receiver.start_receiver(lines, preset, entities, f"{root}/out", bounded=True, compact_every=3)
    held = [s["numRowsTotal"] for q in map(run, queries) for p in q.recentProgress for s in p["stateOperators"]]
    # A batch brings four windows of six rows, and the watermark keeps three more open.
    assert len(held) >= 10 and max(held) <= 2 * 7 * 6 and held[-1] < 7 * 6
    counts = receiver.received_counts(spark, f"{root}/out").groupBy("window_start").agg(F.sum("count").alias("n")).collect()
    assert len(counts) == 40 and {r.n for r in counts} == {10}
