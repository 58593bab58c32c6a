"""Streaming jobs, run bounded over the stored feed, equal their reference SQL."""

from __future__ import annotations

import pytest

from chirpstat.plans import feed_sql as S
from chirpstat.streaming import jobs
from conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "stream_hashtag_counts": (jobs.stream_hashtag_counts, S.HASHTAG_COUNTS_SQL),
    "stream_upsert_window_counts": (jobs.stream_upsert_window_counts, S.HASHTAG_COUNTS_SQL),
    "stream_party_mentions": (jobs.stream_party_mentions, S.PARTY_MENTIONS_SQL),
    "stream_candidate_mentions": (jobs.stream_candidate_mentions, S.STREAM_CANDIDATE_MENTIONS_SQL),
    "stream_running_totals": (jobs.stream_running_totals, S.STREAM_RUNNING_TOTALS_SQL),
    "stream_mention_running_totals": (jobs.stream_mention_running_totals, S.STREAM_MENTION_RUNNING_TOTALS_SQL),
    "stream_carried_totals": (jobs.stream_carried_totals, S.STREAM_CARRIED_TOTALS_SQL),
    "stream_quarantine": (jobs.stream_quarantine, S.STREAM_QUARANTINE_SQL),
    "stream_keyword_filter": (jobs.stream_keyword_filter, S.STREAM_KEYWORD_FILTER_SQL),
    "stream_top_hashtags": (jobs.stream_top_hashtags, S.TOP_HASHTAGS_SQL),
    "latest_window_sql": (jobs.latest_window_sql, S.LATEST_WINDOW_SQL),
    "feed_ingest": (jobs.feed_ingest, S.FEED_INGEST_SQL),
    "feed_relay": (jobs.feed_relay, S.FEED_RELAY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, name):
    job, sql = CASES[name]
    base = data_dir("sf0.01")
    got = job(spark, base).collect()
    want = duck_for(base).execute(sql).fetchall()
    assert_same_rows(got, want, name)
