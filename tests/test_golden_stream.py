"""A hand-checked stream: window boundary, empty window, late row and restart."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from chirpstat.operators import hashtags as H
from chirpstat.operators import ingest
from chirpstat.operators import mentions as M
from chirpstat.sources.settings import Entity
from chirpstat.streaming import jobs
from chirpstat.streaming.io import feed_stream, read_keyed, run

START_MS = 1556445600000  # 2019-04-28 10:00:00 UTC

# Parties and their leading candidates; the posts are made up for the test.
PARTIES = [Entity("vox", "party", ("vox", "abascal"), "Vox"),
           Entity("podemos", "party", ("podemos", "iglesias"), "Podemos"),
           Entity("psoe", "party", ("psoe", "sanchez"), "PSOE"),
           Entity("pp", "party", ("pp", "casado"), "PP"),
           Entity("ciudadanos", "party", ("ciudadanos", "rivera"), "Ciudadanos")]
POSTS = [(1, 1.0, "Sánchez y Casado #28A #Debate"), (2, 5.0, "#28A  #28a SANCHEZ, sánchez."),
         (3, 14.999, "PSOE-Sánchez\n#28A #…"), (4, 15.0, "P.P. happy #Debate,"),
         (5, 20.0, "#Abascal vs @club_Rivera #28A"), (6, 50.0, "Iglesias"), (7, 55.0, "sin etiquetas")]
LATER = [(8, 2.0, "#28A tarde"), (9, 52.0, "#Final"), (10, 600.0, "fin")]


def lines_of(spark, posts):
    rows = [(n, json.dumps({"id": n, "timestamp_ms": str(START_MS + int(round(off * 1000))), "text": t}))
            for n, off, t in posts]
    return spark.createDataFrame(rows, "line_no BIGINT, value STRING").withColumn(
        "arrived_at", F.current_timestamp())


def as_hhmmss(ts):
    return ts.strftime("%H:%M:%S")


def test_golden_windows(spark):
    posts = ingest.valid_posts(lines_of(spark, POSTS))
    counts = H.count_per_window(posts, 15).collect()
    got = sorted((as_hhmmss(r.window_start), r.hashtag, r["count"]) for r in counts)
    assert got == sorted([("10:00:00", "#28A", 2), ("10:00:00", "#28a", 1), ("10:00:00", "#Debate", 1),
                          ("10:00:00", "#…", 1), ("10:00:15", "#28A", 1), ("10:00:15", "#Abascal", 1),
                          ("10:00:15", "#Debate,", 1)])
    mentions = M.count_per_window(posts, PARTIES, 15)
    tokens = {as_hhmmss(r.window_start): r.mentions + r.other_tokens for r in mentions.collect()}
    assert tokens == {"10:00:00": 12, "10:00:15": 7, "10:00:45": 3}
    nonzero = sorted((as_hhmmss(r.window_start), r.entity, r.mentions) for r in mentions.collect() if r.mentions)
    assert nonzero == sorted([("10:00:00", "psoe", 4), ("10:00:00", "pp", 1), ("10:00:15", "pp", 2),
                              ("10:00:15", "vox", 1), ("10:00:15", "ciudadanos", 1), ("10:00:45", "podemos", 1)])
    matrix = M.matrix(M.evolution(M.grid(mentions, PARTIES, 15, first_n=4)), 4)
    got = {r.entity: [r[f"total_{i}"] for i in range(1, 5)] for r in matrix.collect()}
    assert got == {"vox": [0, 1, 1, 1], "podemos": [0, 0, 0, 1], "psoe": [4, 4, 4, 4], "pp": [1, 3, 3, 3],
                   "ciudadanos": [0, 1, 1, 1]}


def test_golden_restart_with_late_row(spark, scratch):
    root = os.path.join(scratch, "golden")
    lines_of(spark, POSTS).write.parquet(f"{root}/in/part=0")
    stream = feed_stream(spark, f"{root}/in")
    run(jobs.start_windowed_append(stream, f"{root}/windows", f"{root}/ck", 15, 10, bounded=True))
    run(jobs.start_running_totals(stream, f"{root}/totals", f"{root}/ck2", bounded=True))
    first = {(as_hhmmss(r.window_start), r.hashtag) for r in spark.read.parquet(f"{root}/windows").collect()}
    assert {w for w, _ in first} == {"10:00:00", "10:00:15"}
    totals = {r.hashtag: r["count"] for r in read_keyed(spark, f"{root}/totals", ["hashtag"], ["count"]).collect()}
    assert totals["#28A"] == 3

    lines_of(spark, LATER).write.parquet(f"{root}/in/part=1")
    stream = feed_stream(spark, f"{root}/in")
    run(jobs.start_windowed_append(stream, f"{root}/windows", f"{root}/ck", 15, 10, bounded=True))
    run(jobs.start_running_totals(stream, f"{root}/totals", f"{root}/ck2", bounded=True))
    after = {(as_hhmmss(r.window_start), r.hashtag, r["count"]) for r in spark.read.parquet(f"{root}/windows").collect()}
    new = {x for x in after if (x[0], x[1]) not in first}
    assert new == {("10:00:45", "#Final", 1)}
    totals = {r.hashtag: r["count"] for r in read_keyed(spark, f"{root}/totals", ["hashtag"], ["count"]).collect()}
    assert totals["#28A"] == 4


def test_watermarked_mentions_drop_only_the_late_row(spark, scratch):
    root = os.path.join(scratch, "golden-mentions")
    lines_of(spark, POSTS).write.parquet(f"{root}/in/part=0")
    run(jobs.start_mention_counts(feed_stream(spark, f"{root}/in"), PARTIES, f"{root}/m", f"{root}/ck", 15,
                                  bounded=True, watermark_seconds=10))
    # A made-up late post naming the PSOE leader, in the closed first window.
    lines_of(spark, [(8, 2.0, "Sánchez tarde"), (9, 600.0, "fin")]).write.parquet(f"{root}/in/part=1")
    run(jobs.start_mention_counts(feed_stream(spark, f"{root}/in"), PARTIES, f"{root}/m", f"{root}/ck", 15,
                                  bounded=True, watermark_seconds=10))
    got = {(as_hhmmss(r.window_start), r.entity): r.mentions for r in jobs.read_mention_counts(spark, f"{root}/m").collect()}
    assert got[("10:00:00", "psoe")] == 4
    assert got[("10:10:00", "psoe")] == 0


def test_latest_window_keeps_its_rows_when_a_restart_adds_to_it(spark, scratch):
    root = os.path.join(scratch, "golden-latest")
    lines_of(spark, POSTS + [(8, 56.0, "#Cierre #Cierre")]).write.parquet(f"{root}/in/part=0")
    run(jobs.start_latest_window(feed_stream(spark, f"{root}/in"), f"{root}/latest", f"{root}/ck", 15,
                                 view="golden_latest", bounded=True))
    # Made-up post in the already published window 10:00:45, delivered after the restart.
    lines_of(spark, [(9, 57.0, "#Cierre #Nuevo")]).write.parquet(f"{root}/in/part=1")
    run(jobs.start_latest_window(feed_stream(spark, f"{root}/in"), f"{root}/latest", f"{root}/ck", 15,
                                 view="golden_latest", bounded=True))
    got = {(as_hhmmss(r.window_start), r.hashtag, r["count"])
           for r in spark.sql("SELECT * FROM global_temp.golden_latest").collect()}
    assert got == {("10:00:45", "#Cierre", 3), ("10:00:45", "#Nuevo", 1)}
