"""Trending hashtags equal a direct count of every window, in one batch or many."""

from __future__ import annotations

import json
import random
import tempfile
from collections import defaultdict

import pytest

from chirpstat.plans import feed_sql
from chirpstat.streaming import trending
from chirpstat.streaming.io import feed_stream, run
from conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale):
    assert_same_rows(trending.trending_hashtags(spark, data_dir(scale)).collect(),
                     duck_for(data_dir(scale)).execute(feed_sql.TRENDING_HASHTAGS_SQL).fetchall(), scale)


def test_late_and_repeated_lines_over_several_batches_and_a_restart(spark):
    # Made-up posts: the length is no multiple of the slide, and some accounts are no integers.
    rng, length, slide, k = random.Random(8), 50, 20, 3
    posts = [(rng.randint(0, 300_999), rng.choice((1, 2, 3, 4, 5, "6", None, 7.5)), rng.choices(("#a", "#b", "#B", "#ñ", "c"), k=2)) for _ in range(120)]
    posts += posts[:30]
    accounts = defaultdict(set)
    for ms, author, words in posts:
        for word in words:
            if word[0] == "#" and type(author) is int:
                for end in range(0, 500, slide):
                    if end - length <= ms / 1000 < end:
                        accounts[end, word].add(author)
    expected = []
    for end in {e for e, _ in accounts}:
        best = sorted((-len(a), word) for (e, word), a in accounts.items() if e == end)[:k]
        expected += [(end, rank, word, -n) for rank, (n, word) in enumerate(best, 1)]

    root = tempfile.mkdtemp(prefix="trending-")
    start = 1_000_000_000_000  # a multiple of the slide, so that times have 13 digits
    for part in range(3):
        lines = [(i, None, json.dumps({"text": " ".join(words), "timestamp_ms": str(start + ms), "user": {"id": author}}))
                 for i, (ms, author, words) in enumerate(posts) if i % 3 == part]
        spark.createDataFrame(lines, "line_no bigint, arrived_at timestamp, value string").coalesce(1).write.parquet(f"{root}/in/part={part}")
        run(trending.start_trending(feed_stream(spark, f"{root}/in/part=*", 1), f"{root}/uses", f"{root}/top", f"{root}/checkpoint", length, slide, k, bounded=True))
    got = trending.read_trending(spark, f"{root}/top").selectExpr("unix_seconds(window_end) - 1000000000", "rank", "hashtag", "accounts")
    assert sorted(map(tuple, got.collect())) == sorted(expected)
