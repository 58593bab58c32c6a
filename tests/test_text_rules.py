"""The four token rules, folding and post validation, on small hand-made rows."""

from __future__ import annotations

import json

import pytest

from chirpstat.functions import text as T
from chirpstat.operators import ingest
from chirpstat.sources.settings import Entity

KEYWORDS = ["zubiria", "Zubiria", "penalver", "Penalver"]

# text, kept by the subscription rule, exact flag, mention tokens of zubiria
RULES = [
    ("Zubiría", True, True, 1),
    ("#Zubiría", True, True, 1),
    ("ZUBIRIA", True, False, 1),
    ("Zubiría,", True, False, 1),
    ("@club_Zubiria", False, False, 1),
    ("zubirias", False, False, 1),
    ("hola\nZubiria", True, False, 1),
    ("Zubiria  Zubiria", True, True, 2),
    ("Zubiria\nZubiria", True, False, 1),
    ("debate", False, False, 0),
    ("Zubiría", True, True, 1),
]


def test_matching_rules_disagree_as_specified(spark):
    df = spark.createDataFrame([(r[0],) for r in RULES], "text STRING")
    got = df.select("text", T.matches_any_keyword("text", KEYWORDS).alias("p1"),
                    T.exact_keyword_flag("text", KEYWORDS).alias("p6"),
                    T.count_matching(T.mention_tokens("text"), ["zubiria"]).alias("p7")).collect()
    assert [(r.text, r.p1, r.p6, r.p7) for r in got] == RULES


def test_fold_keeps_case_spaces_and_other_letters(spark):
    rows = [("Peñalver ÁRBOL", "Penalver ARBOL"), ("Straße Ωmega", "Straße Ωmega"),
            ("é à", "e a"), ("ok️", "ok"), ("  x  ", "  x  ")]
    df = spark.createDataFrame(rows, "s STRING, want STRING")
    assert all(r.got == r.want for r in df.select(T.fold("s").alias("got"), "want").collect())


def test_space_tokens_keep_empty_and_newlines(spark):
    df = spark.createDataFrame([("#A  #a\n#b #A, #…",)], "t STRING")
    r = df.select(T.space_tokens("t").alias("toks"), T.hashtags_of("t").alias("tags")).first()
    assert r.toks == ["#A", "", "#a\n#b", "#A,", "#…"]
    assert r.tags == ["#A", "#a\n#b", "#A,", "#…"]


def test_mention_tokens_delete_punctuation_then_fold_and_lower(spark):
    df = spark.createDataFrame([("P.P. #Zubiría, l'ur  X",)], "t STRING")
    assert df.select(T.mention_tokens("t").alias("m")).first().m == ["pp", "zubiria", "lur", "", "x"]


def test_alias_group_counts_a_token_once(spark):
    df = spark.createDataFrame([("urzubiria futuro nada",)], "t STRING")
    r = df.select(T.count_matching(T.mention_tokens("t"), ["ur", "zubiria"]).alias("n")).first()
    assert r.n == 2


def _line(**fields) -> str:
    return json.dumps(fields, ensure_ascii=False)


# Lines made up for the test: one per validation outcome.
GOOD = dict(id=7, created_at="Sat Mar 07 20:00:00 +0000 2026", timestamp_ms="1772913600000", text="hola #Tag",
            user={"followers_count": 3}, entities={"hashtags": [{"text": "Tag", "indices": [5, 9]}]})
LINES = [
    (1, _line(**GOOD) + "\r", "valid"),
    (2, _line(**{**GOOD, "entities": {"hashtags": []}}), "valid"),
    (3, _line(**{k: v for k, v in GOOD.items() if k not in ("user", "entities")}), "valid"),
    (4, '{"limit":{"track":3}}', "missing_text"),
    (5, _line(**GOOD)[:40], "malformed"),
    (6, "", "malformed"),
    (7, _line(**{**GOOD, "user": {"followers_count": "many"}}), "malformed"),
    (8, _line(**{**GOOD, "text": 5}), "valid"),
    (9, _line(**{k: v for k, v in GOOD.items() if k not in ("timestamp_ms", "created_at")}), "missing_time"),
    (10, _line(**{**GOOD, "timestamp_ms": "1772913600"}), "valid"),
    (11, _line(**{**GOOD, "timestamp_ms": 1772913600000}), "malformed"),
    (12, "[" + _line(**GOOD) + "]", "malformed"),
    (13, _line(**{**GOOD, "text": None}), "missing_text"),
    (14, _line(**{**GOOD, "entities": {"hashtags": ["Tag"]}}), "malformed"),
    (15, _line(**{**GOOD, "user": "nobody"}), "malformed"),
    (16, _line(**{**GOOD, "id": "7"}), "malformed"),
    (17, "   ", "malformed"),
]


@pytest.fixture(scope="module")
def classified(spark):
    lines = spark.createDataFrame([(n, v) for n, v, _ in LINES], "line_no BIGINT, value STRING")
    return {r.line_no: r for r in ingest.classify_lines(lines).collect()}


def test_every_line_gets_its_status(classified):
    assert {n: classified[n].status for n, _, _ in LINES} == {n: s for n, _, s in LINES}


def test_parsed_fields(classified):
    assert classified[1].hashtags == ["Tag"] and classified[1].followers == 3 and classified[1].id == 7
    assert classified[2].hashtags is None
    assert classified[3].followers is None and classified[3].hashtags is None
    assert classified[8].text == "5"
    assert str(classified[10].ts) == "2026-03-07 20:00:00"
    assert str(classified[1].ts) == "2026-03-07 20:00:00"


def test_projection_flag_never_null(spark, classified):
    lines = spark.createDataFrame([(n, v) for n, v, _ in LINES], "line_no BIGINT, value STRING")
    rows = {r.line_no: r for r in ingest.projected(ingest.valid_posts(lines)).collect()}
    assert rows[1].has_hashtag is True and rows[2].has_hashtag is False and rows[3].has_hashtag is False


def test_dictionary_rows_are_plain_values():
    e = Entity("ur", "party", ("ur", "zubiria"), "UR")
    assert e.aliases[0] == e.entity


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from chirpstat.__main__ import available_jobs, main
    assert {"hashtag_counts", "party_mentions", "stream_hashtag_counts", "script_receiver"} <= set(available_jobs())
    assert main(["list"]) == 0
    assert "top_hashtags" in capsys.readouterr().out
