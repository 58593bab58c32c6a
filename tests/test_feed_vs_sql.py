"""Each feed job equals its reference SQL, on clean and dirty tables."""

from __future__ import annotations

import pytest

from chirpstat.plans import feed, feed_sql as S
from conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "validate_records": (feed.validate_records, S.VALIDATE_RECORDS_SQL),
    "reject_summary": (feed.reject_summary, S.REJECT_SUMMARY_SQL),
    "parse_posts": (feed.parse_posts, S.PARSE_POSTS_SQL),
    "project_posts": (feed.project_posts, S.PROJECT_POSTS_SQL),
    "preview_posts": (feed.preview_posts, S.PREVIEW_POSTS_SQL),
    "legacy_projection": (feed.legacy_projection, S.LEGACY_PROJECTION_SQL),
    "fold_accents": (feed.fold_accents, S.FOLD_ACCENTS_SQL),
    "normalized_tokens": (feed.normalized_tokens, S.NORMALIZED_TOKENS_SQL),
    "space_tokens": (feed.space_tokens_of_posts, S.SPACE_TOKENS_SQL),
    "hashtag_counts": (feed.hashtag_counts, S.HASHTAG_COUNTS_SQL),
    "top_hashtags": (feed.top_hashtags, S.TOP_HASHTAGS_SQL),
    "candidate_mentions": (feed.candidate_mentions, S.CANDIDATE_MENTIONS_SQL),
    "party_mentions": (feed.party_mentions, S.PARTY_MENTIONS_SQL),
    "mention_buckets": (feed.mention_buckets, S.MENTION_BUCKETS_SQL),
    "mention_share": (feed.mention_share, S.MENTION_SHARE_SQL),
    "mention_reach": (feed.mention_reach, S.MENTION_REACH_SQL),
    "entity_token_matches": (feed.entity_token_matches, S.ENTITY_TOKEN_MATCHES_SQL),
    "window_token_totals": (feed.window_token_totals, S.WINDOW_TOKEN_TOTALS_SQL),
    "track_keywords_script": (feed.track_keywords_script, S.TRACK_KEYWORDS_SCRIPT_SQL),
    "track_keywords_notebook": (feed.track_keywords_notebook, S.TRACK_KEYWORDS_NOTEBOOK_SQL),
    "keyword_flag": (feed.keyword_flag, S.KEYWORD_FLAG_SQL),
    "keyword_match_audit": (feed.keyword_match_audit, S.KEYWORD_MATCH_AUDIT_SQL),
    "tracked_hashtag_counts": (feed.tracked_hashtag_counts, S.TRACKED_HASHTAG_COUNTS_SQL),
    "tracked_candidate_mentions": (feed.tracked_candidate_mentions, S.TRACKED_CANDIDATE_MENTIONS_SQL),
    "tracked_hashtag_leaderboard": (feed.tracked_hashtag_leaderboard, S.TRACKED_HASHTAG_LEADERBOARD_SQL),
    "late_lines": (feed.late_lines, S.LATE_LINES_SQL),
    "late_line_rate": (feed.late_line_rate, S.LATE_LINE_RATE_SQL),
    "mention_grid": (feed.mention_grid, S.MENTION_GRID_SQL),
    "mention_evolution": (feed.mention_evolution, S.MENTION_EVOLUTION_SQL),
    "mention_matrix": (feed.mention_matrix, S.MENTION_MATRIX_SQL),
    "merge_hashtag_counts": (feed.merge_hashtag_counts, S.MERGE_HASHTAG_COUNTS_SQL),
    "hashtag_leaderboard": (feed.hashtag_leaderboard, S.HASHTAG_LEADERBOARD_SQL),
    "hashtag_trend": (feed.hashtag_trend, S.HASHTAG_TREND_SQL),
    "top_hashtag_totals": (feed.top_hashtag_totals, S.TOP_HASHTAG_TOTALS_SQL),
    "hashtag_entity_cooccurrence": (feed.hashtag_entity_cooccurrence, S.HASHTAG_ENTITY_COOCCURRENCE_SQL),
    "latest_window_mentions": (feed.latest_window_mentions, S.LATEST_WINDOW_MENTIONS_SQL),
    "arrival_time_hashtag_counts": (feed.arrival_time_hashtag_counts, S.ARRIVAL_TIME_HASHTAG_COUNTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    base = data_dir(scale)
    got = job(spark, base).collect()
    want = duck_for(base).execute(sql).fetchall()
    assert_same_rows(got, want, f"{name}@{scale}")
