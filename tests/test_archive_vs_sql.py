"""Each archive job equals its reference SQL, on clean and dirty tables."""

from __future__ import annotations

import pytest

from chirpstat.plans import archive, archive_sql as S
from conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "archive_posts": (archive.archive_posts, S.ARCHIVE_POSTS_SQL),
    "archive_hashtag_counts": (archive.archive_hashtag_counts, S.ARCHIVE_HASHTAG_COUNTS_SQL),
    "parsed_hashtag_counts": (archive.parsed_hashtag_counts, S.PARSED_HASHTAG_COUNTS_SQL),
    "full_text_hashtag_counts": (archive.full_text_hashtag_counts, S.FULL_TEXT_HASHTAG_COUNTS_SQL),
    "lost_extended_hashtags": (archive.lost_extended_hashtags, S.LOST_EXTENDED_HASHTAGS_SQL),
    "archive_party_mentions": (archive.archive_party_mentions, S.ARCHIVE_PARTY_MENTIONS_SQL),
    "archive_mention_evolution": (archive.archive_mention_evolution, S.ARCHIVE_MENTION_EVOLUTION_SQL),
    "archive_backfill": (archive.archive_backfill, S.ARCHIVE_BACKFILL_SQL),
    "merge_carried_totals": (archive.merge_carried_totals, S.MERGE_CARRIED_TOTALS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    base = data_dir(scale)
    got = job(spark, base).collect()
    want = duck_for(base).execute(sql).fetchall()
    assert_same_rows(got, want, f"{name}@{scale}")
