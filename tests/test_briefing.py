"""The daily party briefing equals SQL, and hand-made posts give the expected rows."""

from __future__ import annotations

import datetime as dt

import pytest

from chirpstat.operators import briefing
from chirpstat.plans import campaign, campaign_sql
from conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale):
    assert_same_rows(campaign.party_briefing(spark, data_dir(scale)).collect(),
                     duck_for(data_dir(scale)).execute(campaign_sql.PARTY_BRIEFING_SQL).fetchall(), scale)


def test_newcomers_ties_and_posts_without_account_or_hashtag(spark):
    one, two = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    # Made-up posts about two made-up parties.
    posts = [(one, 1, "b", ["#y", "#x"], ["P"]), (one, None, "a", [], ["P", "Q"]), (two, 1, "a", [], ["P"]), (two, 2, "c", ["#z"], ["P"]), (two, 2, "c", ["#z"], ["P"])]
    table = spark.createDataFrame(posts, "day date, author bigint, text string, tags array<string>, about array<string>")
    assert sorted(map(tuple, briefing.daily(table).collect())) == [
        (one, "P", 2, 1, 1, "#x", "a"), (one, "Q", 1, 0, 0, None, "a"), (two, "P", 3, 2, 1, "#z", "c")]
