"""Properties that must hold whatever the data, and the token rules on random text."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chirpstat.functions import text as T
from chirpstat.operators import hashtags as H
from chirpstat.operators import mentions as M
from chirpstat.plans import feed
from chirpstat.sources.settings import load_entities
from conftest import assert_same_rows, data_dir


def test_mentions_and_other_tokens_add_up_to_the_token_count(spark):
    base = data_dir("sf0.01")
    counts = feed.party_mentions(spark, base)
    totals = feed.window_token_totals(spark, base)
    joined = counts.join(totals, "window_start")
    assert joined.where(F.col("mentions") + F.col("other_tokens") != F.col("tokens")).count() == 0
    assert counts.select("window_start").distinct().count() == totals.count()


def test_running_totals_never_fall_and_end_at_the_total(spark):
    base = data_dir("sf0.01")
    evo = feed.mention_evolution(spark, base).collect()
    by_entity = {}
    for r in sorted(evo, key=lambda r: (r.entity, r.window_no)):
        by_entity.setdefault(r.entity, []).append(r)
    for rows in by_entity.values():
        assert all(a.cumulative <= b.cumulative for a, b in zip(rows, rows[1:]))
        assert rows[-1].cumulative == sum(r.mentions for r in rows)


def test_totals_equal_unwindowed_counts_and_top_totals_stay_below(spark):
    base = data_dir("sf0.01")
    posts = feed.feed_posts(spark, base)
    windowed = H.totals(H.count_per_window(posts, 300))
    assert_same_rows(windowed.collect(), H.count_all(posts).collect(), "totals")
    exact = {r.hashtag: r["count"] for r in windowed.collect()}
    assert all(r["count"] <= exact[r.hashtag] for r in feed.top_hashtag_totals(spark, base).collect())


def test_repartitioning_changes_nothing(spark):
    base = data_dir("sf0.01")
    posts = feed.feed_posts(spark, base)
    shuffled = posts.repartition(13, "text")
    ents = load_entities(spark, base, "party")
    assert_same_rows(M.count_per_window(shuffled, ents, 300).collect(),
                     M.count_per_window(posts, ents, 300).collect(), "mentions")
    assert_same_rows(H.leaderboard(H.count_all(shuffled)).collect(),
                     H.leaderboard(H.count_all(posts)).collect(), "leaderboard")


# The rules restated in plain Python, for random Latin text.
FOLD = str.maketrans(T.ACCENTED_LOWER + T.ACCENTED_UPPER, T.PLAIN_LOWER + T.PLAIN_UPPER)


def py_fold(s: str) -> str:
    return "".join(c for c in s if not unicodedata.category(c).startswith("M")).translate(FOLD)


def py_mention_tokens(s: str) -> list[str]:
    return [py_fold(t).lower() for t in "".join(c for c in s if c not in "#',.").split(" ")]


def py_hashtags(s: str) -> list[str]:
    return [t for t in s.split(" ") if t.startswith("#")]


ALPHABET = st.sampled_from(list("abcxyzABCXYZ ñÑéÉüÜçÇ#',.@_-\n") + ["\u0301", "\u0303", "\ufe0f"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_token_rules_match_their_plain_statement(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    rows = df.select("i", T.fold("t").alias("f"), T.mention_tokens("t").alias("m"),
                     T.hashtags_of("t").alias("h")).collect()
    for r in rows:
        s = texts[r.i]
        assert r.f == py_fold(s)
        assert list(r.m) == py_mention_tokens(s)
        assert list(r.h) == py_hashtags(s)
