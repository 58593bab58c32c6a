"""Physical plans: no Python in the core queries, one JSON parse, pruned scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from chirpstat.operators import mentions
from chirpstat.plans import archive, feed
from chirpstat.sources.settings import Entity
from conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


FEED_QUERIES = [feed.validate_records, feed.parse_posts, feed.hashtag_counts, feed.top_hashtags,
                feed.party_mentions, feed.candidate_mentions, feed.mention_buckets, feed.window_token_totals,
                feed.track_keywords_script, feed.keyword_flag, feed.hashtag_entity_cooccurrence,
                feed.mention_grid, feed.mention_evolution, feed.tracked_hashtag_counts,
                feed.approx_distinct_hashtags, feed.approx_hashtag_window_counts,
                feed.approx_top_hashtags]


@pytest.mark.parametrize("job", FEED_QUERIES, ids=lambda j: j.__name__)
def test_feed_queries_parse_once_without_python(spark, job):
    text = plan_of(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text
    parses = [ln for ln in text.splitlines() if "from_json(" in ln]
    # Jobs that checkpoint an intermediate parse in that job and read the checkpoint here.
    assert len(parses) <= 1


def test_feed_scan_reads_only_needed_columns(spark):
    text = plan_of(feed.hashtag_counts(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", text)
    assert any(s == "struct<value:string>" for s in schemas)


def test_archive_scan_prunes_nested_columns(spark):
    text = plan_of(archive.archive_hashtag_counts(spark, data_dir("sf0.001")))
    schema = [s for s in re.findall(r"ReadSchema: (struct<.*>)", text) if "_id" in s][0]
    assert "user" not in schema and "extended_tweet" not in schema and "entities" not in schema
    assert "EvalPython" not in text


def test_mention_counts_shuffle_once(spark):
    text = plan_of(feed.party_mentions(spark, data_dir("sf0.001")))
    # A small single-file input is also dealt round-robin to all cores before parsing.
    assert len(re.findall(r"^Arguments: hashpartitioning", text, flags=re.M)) == 1
    assert "partial_sum" in text


def test_grid_deals_out_days_before_it_makes_their_windows(spark):
    first, last, step = dt.datetime(1970, 1, 1, 5, tzinfo=dt.UTC), dt.datetime(2026, 3, 2, 2, tzinfo=dt.UTC), 5 * 3600
    n = int((last - first).total_seconds()) // step + 1
    last = first + dt.timedelta(seconds=(n - 1) * step)
    counts = spark.createDataFrame([(first, "a", 2), (last, "b", 3)], "window_start timestamp, entity string, mentions bigint")
    grid = mentions.grid(counts, [Entity(e, "party", (e,), e) for e in "ab"], step)
    text = plan_of(grid)
    assert text.rindex("explode(sequence(") > text.index("RoundRobinPartitioning") > text.index("explode(sequence(")
    rows = {(r.window_no, r.entity): r.mentions for r in grid.collect()}
    assert set(rows) == {(i, e) for i in range(1, n + 1) for e in "ab"}
    assert {k: v for k, v in rows.items() if v} == {(1, "a"): 2, (n, "b"): 3} and grid.count() == 2 * n


def test_top_k_limits_before_the_shuffle(spark):
    text = plan_of(feed.top_hashtags(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text
