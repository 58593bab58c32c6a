"""Approximate hashtag statistics meet their error bounds against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chirpstat.operators import sketches
from chirpstat.plans import feed
from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_per_window_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = {r.window_start: r.n for r in feed.hashtag_counts(spark, base).groupBy("window_start")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    approx = {r.window_start: r.distinct_hashtags for r in feed.approx_distinct_hashtags(spark, base).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_heavy_hitters_bounds(spark, scale):
    base = data_dir(scale)
    exact = {r.hashtag: r["count"] for r in feed.hashtag_leaderboard(spark, base).collect()}
    total = sum(exact.values())
    got = {r.hashtag: r["count"] for r in feed.approx_top_hashtags(spark, base).collect()}
    assert {h for h, n in exact.items() if n > 0.01 * total} <= got.keys()
    assert not {h for h in got if exact[h] < 0.005 * total}
    assert all(abs(got[h] - exact[h]) <= 0.005 * total for h in got)


def test_heavy_hitters_with_summaries_forced_to_shrink(spark):
    """Many partitions and few counters: the merge still keeps the hot key (skewed data)."""
    # Hashtags made up for the test: one hot key, a long tail of singletons, two middling keys.
    rows = [("#hot",)] * 3000 + [(f"#t{i}",) for i in range(6000)] + [("#warm",)] * 400 + [("#cold",)] * 150
    occ = spark.createDataFrame(rows, "hashtag STRING").repartition(16)
    got = {r.hashtag: r["count"] for r in sketches.heavy_hitters(occ, support=0.05, error=0.01).collect()}
    total = len(rows)
    # #hot is above the support and must appear; #cold is under half of it and must not.
    assert "#hot" in got and "#cold" not in got
    assert 3000 - 0.01 * total <= got["#hot"] <= 3000


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_count_min_never_under_and_rarely_over(spark, scale):
    base = data_dir(scale)
    exact = feed.hashtag_counts(spark, base)
    volume = exact.groupBy("window_start").agg(F.sum("count").alias("w"))
    approx = feed.approx_hashtag_window_counts(spark, base).withColumnRenamed("count", "est")
    joined = exact.join(approx, ["window_start", "hashtag"], "full").join(volume, "window_start")
    rows = joined.collect()
    assert all(r["count"] is not None and r.est is not None for r in rows)
    assert all(r.est >= r["count"] for r in rows)
    within = sum(1 for r in rows if r.est - r["count"] <= 0.001 * r.w)
    assert within >= 0.99 * len(rows)
