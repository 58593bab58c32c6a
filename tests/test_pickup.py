"""Hashtag pickup equals SQL that compares posts in pairs, and a direct count with ties."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from chirpstat.operators import pickup
from chirpstat.plans import campaign, campaign_sql
from conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale):
    assert_same_rows(campaign.hashtag_pickup(spark, data_dir(scale)).collect(),
                     duck_for(data_dir(scale)).execute(campaign_sql.HASHTAG_PICKUP_SQL).fetchall(), scale)


def test_edges_of_the_span_and_posts_of_the_same_moment(spark):
    rng, span = random.Random(9), 5
    posts = [(rng.choice((1, 2, 3, None)), rng.randint(-20, 40), ["#a"] if rng.random() < 0.7 else ["#a", "#b"]) for _ in range(80)]
    expected = {}
    for account, at, tags in posts:
        for tag in tags if account else ():
            others = [t - at for a, t, with_tags in posts if a not in (None, account) and tag in with_tags]
            n, before, after = expected.get((account, tag), (0, 0, 0))
            expected[account, tag] = (n + 1, before + sum(-span <= d < 0 for d in others), after + sum(0 < d <= span for d in others))
    table = spark.createDataFrame(posts, "account_id bigint, at bigint, tags array<string>").withColumn("ts", F.timestamp_seconds("at"))
    got = {(r.account_id, r.hashtag): (r.posts, r.before, r.after) for r in pickup.around(table, span).collect()}
    assert got == expected and pickup.around(table.where("false"), span).count() == 0
