"""Influence, retweets, merged posts and window reports against SQL and brute force."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chirpstat.operators import influence, report, retweets, tone
from chirpstat.plans import campaign, campaign_sql, feed, feed_sql
from chirpstat.sources.versioned import merge_rows, newest_version, read_versioned
from conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "retweet_spread": (campaign.retweet_spread, campaign_sql.RETWEET_SPREAD_SQL),
    "merge_feed_into_archive": (campaign.merge_feed_into_archive, campaign_sql.MERGE_FEED_INTO_ARCHIVE_SQL),
    "window_report": (feed.window_report, feed_sql.WINDOW_REPORT_SQL),
    "entity_hashtag_share": (feed.entity_hashtag_share, feed_sql.ENTITY_HASHTAG_SHARE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(scale)).collect(), duck_for(data_dir(scale)).execute(sql).fetchall(), f"{name}@{scale}")


# ---------------------------------------------------------------- influence

def _exact_shares(edges: list[tuple]) -> dict:
    """Shares of the random walk by solving its equations."""
    nodes = sorted({x for a, b, _ in edges for x in (a, b)})
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    weight = np.zeros((n, n))
    for a, b, w in edges:
        weight[at[a], at[b]] += w
    out = weight.sum(1, keepdims=True)
    move = np.where(out > 0, 0.85 * weight / np.maximum(out, 1) + 0.15 / n, 1 / n)
    shares = np.linalg.lstsq(np.vstack([move.T - np.eye(n), np.ones(n)]), np.append(np.zeros(n), 1), rcond=None)[0]
    return dict(zip(nodes, shares))


def test_influence_is_within_a_thousandth_of_the_exact_walk(spark):
    rng = random.Random(6)
    edges = {(rng.randint(0, 40), rng.randint(0, 9) ** 2): rng.randint(1, 5) for _ in range(120)}
    edges |= {(100, 101): 1, (101, 100): 7, (200, 201): 1, (201, 202): 1, (202, 203): 1, (203, 204): 1}
    edges = [(a, b, w) for (a, b), w in edges.items() if a != b]
    got = {r.account: r.share for r in influence.visit_shares(spark.createDataFrame(edges, "source bigint, target bigint, weight bigint")).collect()}
    exact = _exact_shares(edges)
    assert got.keys() == exact.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[x] / exact[x] - 1) < 1e-3 for x in exact)


def test_links_count_posts_not_repetitions(spark):
    posts = [(1, [2, 2, 3, None, 1]), (1, [2]), (None, [2]), (4, None), (5, [])]
    rows = influence.links(spark.createDataFrame(posts, "author bigint, addressed array<bigint>")).collect()
    assert {tuple(r) for r in rows} == {(1, 2, 2), (1, 3, 1)}


def test_influence_of_the_archive(spark):
    rows = campaign.account_influence(spark, data_dir("odd")).collect()
    tweets = {}
    for r in campaign.read_archive(spark, data_dir("odd")).select("id", "_id", "text", "user.id", "entities.user_mentions.id", "in_reply_to_user_id").join(
            campaign.archive_posts(spark, data_dir("odd")).select("id"), "id").toDF("id", "key", "text", "author", "named", "reply").where("text IS NOT NULL").collect():
        tweets[r.id] = max(tweets.get(r.id, r), r, key=lambda x: x.key)
    edges = Counter((r.author, x) for r in tweets.values() if r.author is not None
                    for x in {*(r.named or []), r.reply} - {None, r.author})
    exact = _exact_shares([(a, b, w) for (a, b), w in edges.items()])
    by = Counter(b for _, b in edges)
    assert {r.account_id: r.addressed_by for r in rows} == {x: by[x] for x in exact}
    assert all(abs(r.influence / exact[r.account_id] - 1) < 1e-3 for r in rows)


# ----------------------------------------------------------------- retweets

def test_sources_of_cut_and_whole_messages(spark):
    texts = [(1, "RT @Ana: hola mundo", "bo"), (2, "RT @ana: hola mundo", "cy"), (3, "RT @ana: hola…", "bo"), (4, "RT @ana: …", "bo"), (5, "RT @ana: ", "bo"),
             (6, "RT @ana: Hola mundo", "bo"), (7, "RT @añil: x", "bo"), (8, "RT @ana:x", "ana"), (9, "hola…", "ANA"), (10, "hola mundo", "Ana"),
             (11, "hola\nmundo 😀 y más", "ana"), (12, "RT @ana: hola\nmundo 😀…", "bo"), (13, "hola mundo", "ana"), (14, "hola mundo", None)]
    rows = [(i, None, t, "hola mundo entero" if i == 13 else None, i % 3, s) for i, t, s in texts]
    posts = spark.createDataFrame(rows, "id bigint, ts timestamp, text string, full_text string, author bigint, screen_name string")
    got = {(r.handle, r.message): (r.retweets, r.accounts, r.source_id) for r in retweets.spread(retweets.with_message(posts)).collect()}
    assert got == {("ana", "hola mundo"): (2, 2, 10), ("ana", "hola…"): (1, 1, 9), ("ana", "…"): (1, 1, 8), ("ana", ""): (1, 1, None),
                   ("ana", "Hola mundo"): (1, 1, None), ("ana", "hola\nmundo 😀…"): (1, 1, 11)}


# -------------------------------------------------------------- merged table

def test_merging_again_changes_nothing_and_touches_only_changed_parts(spark):
    root = tempfile.mkdtemp(prefix="chirpstat-test-") + "/merged"
    first = [r[:] for r in campaign.merge_feed_into_archive(spark, data_dir("sf0.001"), root).collect()]
    version = newest_version(spark, root)
    again = [r[:] for r in campaign.merge_feed_into_archive(spark, data_dir("sf0.001"), root).collect()]
    assert newest_version(spark, root) == version
    assert_same_rows(first, again)


def test_a_merge_rewrites_changed_parts_and_survives_a_broken_one(spark):
    root, schema = tempfile.mkdtemp(prefix="chirpstat-test-"), "id BIGINT, text STRING"
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    assert read_versioned(spark, root, schema).collect() == []
    assert merge_rows(rows((1, "a"), (1 << 50, "b"), (3 << 50, "c")), root) == [0, 4, 12]
    assert merge_rows(rows((1, "a"), (1 << 50, "B"), ((1 << 50) + 1, None)), root) == [4]
    # Made up for the test: an update that broke off before its list of parts was complete.
    rows((1, "lost")).write.parquet(f"{root}/data/version=2/part=0")
    spark.createDataFrame([(0, 2)], "part BIGINT, written BIGINT").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/_parts/version=2")
    want = [(1, "a"), (1 << 50, "B"), ((1 << 50) + 1, None), (3 << 50, "c")]
    assert sorted(map(tuple, read_versioned(spark, root, schema).collect())) == want
    assert merge_rows(rows((3 << 50, "d")), root) == [12]
    assert sorted(map(tuple, read_versioned(spark, root, schema).collect()))[-1] == (3 << 50, "d")


# ------------------------------------------------------------- window report

def test_report_files_follow_each_other_in_order(spark):
    out = tempfile.mkdtemp(prefix="chirpstat-test-") + "/report"
    counts = spark.range(5000).select(F.timestamp_seconds(F.col("id") % 3 * 60).alias("window_start"), F.lit("hashtag").alias("section"),
                                      F.concat(F.lit("#"), "id").alias("name"), (F.col("id") % 50).alias("count"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    report.in_report_order(counts).write.parquet(out)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    rows = [tuple(r.values()) for f in files for r in pq.read_table(os.path.join(out, f)).to_pylist()]
    assert len(files) > 3 and [r[:3] for r in rows] == sorted(r[:3] for r in rows)
    for start in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == start]
        assert [r[2] for r in own] == list(range(1, len(own) + 1))
        assert [r[3:] for r in own] == sorted((r[3:] for r in own), key=lambda x: (-x[1], x[0].encode()))


# --------------------------------------------------------------------- tone

SIGNS = {1.0: "👏💪", 0.0: "😡👎"}


def _signed(n: int) -> list[tuple]:
    """Made-up posts whose words tell approval from anger, most of the time."""
    rng = random.Random(9)
    mood = {1.0: ["bien", "gracias", "orgullo", "futuro"], 0.0: ["mal", "basta", "mentira", "vergüenza"]}
    out = []
    for i in range(n):
        label = float(rng.random() < 0.7)
        words = rng.choices(["de", "la", "campaña", f"n{i}"], k=6) + rng.choices(mood[label], k=2) + [rng.choice(mood[rng.choice([0.0, 1.0])])]
        rng.shuffle(words)
        out.append((" ".join([*words, rng.choice(SIGNS[label])]),))
    return out


def test_tone_is_learnt_from_words_and_kept(spark):
    posts = spark.createDataFrame([*_signed(600), ("👏 y 👎",), ("sin señal",), (None,)], "text string")
    signed = tone.signed_posts(posts)
    assert signed.count() == 600
    model, quality = tone.train(signed)
    quality = quality.first()
    assert quality.ranking > 0.9 and abs(quality.mean_approval - quality.approving) < 0.1
    judge = lambda m, *texts: [r.approval for r in tone.judge(spark.createDataFrame([(t,) for t in texts], "text string"), m).collect()]
    good, same, again, bad, _ = found = judge(model, "gracias, qué orgullo", "gracias, 😡 qué 👎 orgullo", "gracias, qué orgullo", "basta de mentira", "👏")
    assert good == same == again > 0.7 > 0.5 > bad
    path = tempfile.mkdtemp(prefix="chirpstat-test-") + "/model"
    model.save(path)
    assert judge(tone.PipelineModel.load(path), "gracias, qué orgullo", "basta de mentira") == [found[0], found[3]]
    assert tone.train(signed.where("label = 1"))[0] is None and judge(None, "gracias") == [None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_posts_about_each_party(spark, scale):
    rows = campaign.live_party_tone(spark, data_dir(scale)).collect()
    want = duck_for(data_dir(scale)).execute(feed_sql.PARTY_POSTS_SQL).fetchall()
    assert_same_rows([r[:3] for r in rows], want, scale)
    assert all(0 <= r.approval <= 1 for r in rows)
