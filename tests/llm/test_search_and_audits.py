"""Exact search, filter interactions and source divergence against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from chirpstat.llm import filter_interactions, pivot_search, source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, part string, failed int, term string"


# ------------------------------------------------------------- exact search

def _vectors() -> list[tuple]:
    """Made-up clusters, copies of one vector, ties, and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] + 0.2 * rng.standard_normal(8)).tolist(), "x") for i in range(300)]
    rows += [(i, centres[0].tolist(), "x") for i in range(300, 340)]
    rows += [(340, [0.0] * 8, "x"), (341, [3e4] * 8, "x"), (342, [0.5], "x"), rows[7]]
    return rows + [(400, None, "x"), (410, [1.0, None], "x"), (420, [float("nan")] * 8, "x"), (430, [float("inf")] * 8, "x"), (None, [1.0] * 8, "x")]


@pytest.mark.parametrize("annulus, query_block", [(4096, 8192), (16, 5)])
def test_largest_products_match_all_pairs(spark, annulus, query_block):
    rows = _vectors()
    base = pivot_search.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string").repartition(3))
    got = defaultdict(list)
    queries = base.where("vec_id % 10 = 0")
    for r in pivot_search.largest_products(queries, base, 10, annulus, query_block).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    whole = {i: np.pad(np.floor(np.array(v) * 1024).astype(int), (0, 8 - len(v))) for i, v, _ in rows[:-5]}
    assert set(got) == {i for i in whole if i % 10 == 0}
    for query, found in got.items():
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        assert found == [(n + 1, i, -score) for n, (score, i) in enumerate(best)]


def test_annuli_far_from_a_query_stay_closed():
    rng = np.random.default_rng(5)
    centres = 1000 * np.eye(8)[:4]
    vectors = np.concatenate([c + rng.integers(-20, 20, (50, 8)) for c in centres]).astype(np.int64)
    pivots = pivot_search.Pivots(centres.astype(np.int64), np.sqrt((vectors ** 2).sum(1).max()))
    away = pivots.distances(pivots.lifted(vectors))
    annuli = pd.DataFrame({"pivot": range(4), "inner": [away[away.argmin(1) == p, p].min() for p in range(4)],
                                        "outer": [away[away.argmin(1) == p, p].max() for p in range(4)]})
    bounds, scores = pivots.best_scores(vectors, annuli), vectors @ vectors.T
    for p in range(4):
        assert (scores[:, away.argmin(1) == p].max(1) <= bounds[:, p]).all()
    assert (bounds[:50, 1:] < np.sort(scores[:50], 1)[:, -11, None]).all()


def test_search_in_small_and_empty_tables(spark):
    rows = [(0, [1.0]), (1, [2.0])]
    for n, expected in ((0, []), (1, []), (2, [(0, 1, 1, 2 * 1024 ** 2)])):
        base = pivot_search.whole_vectors(spark.createDataFrame(rows[:n], "vec_id bigint, embedding array<double>"))
        assert [tuple(r) for r in pivot_search.largest_products(base.where("vec_id = 0"), base).collect()] == expected


# ------------------------------------------------------ filter interactions

def _documents() -> list[tuple]:
    """Made-up texts around every limit of the filters, with copies, nulls and a repeated id."""
    rng = random.Random(8)
    words = lambda n, of: " ".join(rng.choice(of) for _ in range(n))
    many = ["".join(rng.choices("abcdefghé", k=6)) for _ in range(3000)]
    texts = [None, "", "one two", "ONE two $5", words(250, many), words(250, many[:40]), words(250, many) + " A" * 60, words(199, many), words(200, many),
             words(220, many) + " | # x", words(250, many[:20]) + " &" + " B" * 90, "a\x0bb\x0cc\xa0d"]
    texts += [texts[4]] * 4 + [texts[9]] * 2
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s", "t", None, ""])) for i, t in enumerate(texts)]
    return [(*r, "p", 77, "t") for r in [*rows, rows[4], (None, texts[4], "en", "s"), (3, "same id", "en", "t")]]


def _fails(rows: list[tuple]) -> list[str]:
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((r[1] or "") == text and None not in (r[0], doc_id) and r[0] < doc_id for r in rows)
        found = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), earlier]
        out.append("".join(x for x, failed in zip("ABCDE", found) if failed))
    return out


def test_filter_interactions_match_applying_every_order(spark):
    rows = _documents()
    labels = [(4, 1, 0), (5, 0, 1), (5, 1, 0), (9, 1, 1), (12, None, 1), (3, 1, None), (99, 1, 1), (None, 1, 1)]
    got = filter_interactions.filter_interactions(filter_interactions.failed_filters(spark.createDataFrame(rows, SCHEMA).repartition(3)),
                                                  spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    fails, expected = _fails(rows), set()
    for part in {r[3] or "" for r in rows}:
        mine = [(r[0], f) for r, f in zip(rows, fails) if (r[3] or "") == part]
        steps, shares = [], Counter()
        for order in permutations("ABCDE"):
            left = mine
            for n, x in enumerate(order):
                gone, left = [d for d in left if x in d[1]], [d for d in left if x not in d[1]]
                shares[x] += len(gone)
                steps.append((part, "".join(order), n + 1, len(left), len(gone), sum(x in f for _, f in mine) - len(gone), sum(f == x for _, f in mine),
                              sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)))
        expected |= {(*s, shares[s[1][s[2] - 1]]) for s in steps}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


# -------------------------------------------------------- source divergence

def _divergences(rows: list[tuple], top: int) -> set[tuple]:
    uses, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang, among in docs.items():
        kept = [t for t, n in among.items() if n >= 3]
        own = {s: c for (at, s), c in uses.items() if at == lang}
        shares = {}
        for s, c in [*own.items(), (None, sum(own.values(), Counter()))]:
            shares[s] = [1 + 10 ** 9 * (c[t] + 1) // (sum(c[t] for t in kept) + len(kept)) for t in kept]
        for s in own:
            pairs = [(o, sum((p - q) ** 2 // q for p, q in zip(shares[s], shares[o]))) for o in own if o != s]
            terms = [(t, (p - q) ** 2 // q) for t, p, q in zip(kept, shares[s], shares[None]) if own[s][t] and p > q]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, *x, n + 1) for n, x in enumerate(ranked)}
    return out


@pytest.mark.parametrize("block_terms", [1 << 20, 7])
def test_divergence_matches_full_vocabularies(spark, block_terms):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcÉéßx日", k=rng.randint(1, 3))) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(vocabulary[i % 7:], k=rng.randint(0, 50))) + rng.choice(["", "1A_b`C{d", "\x7fQ\x00q"]),
             rng.choice(["en", "de", None]), rng.choice(["s", "t", "u", "é", None]), "p", 7, "t") for i in range(120)]
    rows += [(200, None, "fr", "s", None, None, None), (201, "!", "fr", "t", None, None, None), (202, "once", "it", "s", None, None, None), rows[3]]
    got = source_divergence.divergence_audit(spark.createDataFrame(rows, SCHEMA).repartition(3), top_terms=15, block_terms=block_terms)
    got = [tuple(r) for r in got.collect()]
    expected = _divergences(rows, 15)
    assert len(got) == len(expected) and set(got) == expected


def test_shares_stay_exact_beyond_64_bits():
    for n, total in ((10 ** 15, 3 * 10 ** 15 + 7), (0, 1), (12345678901, 98765432109)):
        assert int(source_divergence._shares(n, total)) == 1 + 10 ** 9 * (n + 1) // total


def test_audits_of_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert source_divergence.divergence_audit(none).collect() == []
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_interactions.filter_interactions(filter_interactions.failed_filters(none), labels).collect() == []
