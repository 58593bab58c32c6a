"""Conversations, account names and hashtag families against SQL and brute force."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from chirpstat.operators import chains, families, names, threads
from chirpstat.plans import campaign, campaign_sql
from conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "reply_threads": (campaign.reply_threads, campaign_sql.REPLY_THREADS_SQL),
    "account_name_mentions": (campaign.account_name_mentions, campaign_sql.ACCOUNT_NAME_MENTIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(scale)).collect(), duck_for(data_dir(scale)).execute(sql).fetchall(), f"{name}@{scale}")


def test_chains_end_where_single_steps_end(spark):
    rng = random.Random(4)
    links = {n: n + 1 for n in range(37)} | {n: rng.randint(0, 400) for n in range(100, 300)} | {500: 500, 501: 502, 502: 501, 503: 501}
    expected = set()
    for node in links:
        at, steps = node, 0
        while at in links and steps <= len(links):
            at, steps = links[at], steps + 1
        if at not in links:
            expected.add((node, at, steps))
    got = {tuple(r) for r in chains.ends(spark.createDataFrame(list(links.items()), "node bigint, next bigint")).collect()}
    assert got == expected and (0, 37, 37) in got
    assert chains.ends(spark.createDataFrame([], "node bigint, next bigint")).count() == 0


def test_threads_without_their_first_post_and_circles(spark):
    # Made-up posts: 2 and 3 answer 1, 5 answers a post that isn't stored, 7 and 8 answer each other, 9 leads there.
    posts = spark.createDataFrame([(1, 50, 10, None), (2, 20, 11, 1), (3, 30, None, 2), (5, 40, 11, 4), (7, 1, 1, 8), (8, 1, 1, 7), (9, 1, 1, 7), (10, 1, 1, None)],
                                  "id bigint, ts bigint, author bigint, answers bigint")
    assert sorted(map(tuple, threads.summaries(posts).collect())) == [(1, 3, 2, 2, 20, 50), (4, 1, 1, 1, 40, 40)]


def test_names_in_long_tokens_equal_a_direct_search(spark):
    rng = random.Random(5)
    known = {"".join(rng.choices("abñ_", k=rng.choice((1, 3, 4, 7)))) for _ in range(60)} | {"x" * 300, "nowhere"}
    tokens = {"".join(rng.choices("abñ_@:", k=n)) for n in (1, 2, 5, 9, 14, 255, 256, 257, 700)} | {"x" * 299, "a" + "x" * 600, "🙂abñ"}
    got = [tuple(r) for r in names.names_in(spark.createDataFrame([(t,) for t in tokens], "token string"),
                                            spark.createDataFrame([(n,) for n in known], "name string")).collect()]
    assert sorted(got) == sorted((t, n) for t in tokens for n in known if n in t)


def test_plan_of_name_mentions_does_not_grow_with_the_names(spark):
    posts = spark.createDataFrame([(1, ["ana", "@user99999:", ""]), (2, ["ana", "banana"])], "id bigint, tokens array<string>")
    known = spark.range(100_000).select(F.concat(F.lit("user"), "id").alias("name")).unionByName(spark.createDataFrame([("ana",), ("",)], "name string"))
    got = {r.name: (r.mentions, r.posts) for r in names.mentions(posts, known).collect()}
    assert got == {"ana": (3, 2), **{f"user{'9' * n}": (1, 1) for n in range(1, 6)}}
    assert names.mentions(posts, known.where("false")).count() == 0


def test_only_pieces_that_begin_like_a_name_are_looked_up(spark):
    # Made-up accounts of ten different lengths, and links that name none of them.
    known = spark.range(200).select(F.concat(F.lit("account_"), F.repeat(F.lit("x"), (F.col("id") % 10).cast("int")), F.lpad("id", 3, "0")).alias("name"))
    links = spark.range(500).select(F.concat(F.lit("https://example/"), F.md5(F.col("id").cast("string"))).alias("token"))
    named = spark.createDataFrame([("@account_000:",), ("account_x001account_010",)], "token string")
    assert names.possible_names(links, known).count() == 0
    assert names.possible_names(links.unionByName(named), known).count() <= 3 * 10
    assert sorted(map(tuple, names.names_in(links.unionByName(named), known).collect())) == [
        ("@account_000:", "account_000"), ("account_x001account_010", "account_010"), ("account_x001account_010", "account_x001")]


def _one_letter_apart(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing one letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        differ = [(x, y) for x, y in zip(a, b) if x != y]
        return len(differ) == 1 and all(c.isalpha() for c in differ[0])
    return len(b) - len(a) == 1 and any(b[i].isalpha() and b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_families_equal_comparing_all_pairs(spark):
    rng = random.Random(6)
    counts = {"#" + "".join(rng.choices("abA1_", (5, 4, 2, 1, 1), k=rng.choice((5, 6, 7, 8)))) + rng.choice(("", "", "…", ".x")): rng.randint(1, 9) for _ in range(900)}
    counts |= {"#Elección2019": 7, "#eleccion2019,": 2, "#elecion2019": 1, "#eleccion201": 3, "#": 4, "##dos": 5, "#…": 6}
    stems: dict[str, int] = {}
    stem = {h: re.match(r"#(\w*)", h.lower().replace("ó", "o"))[1] for h in counts}
    for h, n in counts.items():
        if stem[h]:
            stems[stem[h]] = stems.get(stem[h], 0) + n
    heavy = lambda s: (-stems[s], s)
    points = {s: min([s, *(t for t in stems if min(len(s), len(t)) >= 6 and _one_letter_apart(s, t))], key=heavy) for s in stems}

    def family(s: str) -> str:
        return s if points[s] == s else family(points[s])

    totals: dict[str, int] = {}
    for s, n in stems.items():
        totals[family(s)] = totals.get(family(s), 0) + n
    got = families.with_family(spark.createDataFrame(list(counts.items()), "hashtag string, count bigint"))
    assert got.columns == ["hashtag", "count", "family", "family_count"]
    expected = [(h, n, family(stem[h]), totals[family(stem[h])]) for h, n in counts.items() if stem[h]]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert any(points[points[s]] != points[s] for s in stems)  # some families take more than one step
