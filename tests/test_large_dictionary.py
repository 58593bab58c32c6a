"""Mention counts with large dictionaries and overlapping aliases."""

from __future__ import annotations

from chirpstat.operators import mentions as M
from chirpstat.plans import feed
from chirpstat.sources.settings import Entity, load_entities
from conftest import assert_same_rows, data_dir


def test_large_dictionary_counts_like_a_small_one(spark):
    base = data_dir("sf0.001")
    posts = feed.feed_posts(spark, base)
    real = load_entities(spark, base, "party")
    # Invented filler entities that never match.
    filler = [Entity(f"zz{i:04d}", "party", (f"qqq{i:04d}xyz",), f"ZZ{i}") for i in range(300)]
    small = M.count_per_window(posts, real, 300).collect()
    rows = M.count_per_window(posts, real + filler, 300).collect()
    assert len(rows) == len(small) // len(real) * (len(real) + len(filler))
    assert_same_rows([r for r in rows if not r.entity.startswith("zz")], small, "real entities")
    assert all(r.mentions == 0 for r in rows if r.entity.startswith("zz"))


def test_alias_shared_by_two_entities_and_substring_aliases(spark):
    # Posts made up for the test.
    df = spark.createDataFrame([("2026-03-01 10:00:00", "urzubiria futuro ur"), ("2026-03-01 10:00:01", "nada")],
                               "ts STRING, text STRING").selectExpr("to_timestamp(ts) AS ts", "text")
    ents = [Entity("a", "party", ("ur", "zubiria"), "A"), Entity("b", "candidate", ("zubiria",), "B"),
            Entity("c", "party", ("",), "C")]
    got = {(r.entity, r.mentions) for r in M.count_per_window(df, ents, 60).collect()}
    assert got == {("a", 3), ("b", 1), ("c", 4)}
