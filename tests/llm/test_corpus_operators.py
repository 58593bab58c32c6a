"""Corpus operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from chirpstat.llm import (byte_bpe, chat_format, compression_quality, line_dedup, near_duplicates, packing, projected_neighbours,
                           quality_rules, substring_dedup, url_filter)
from chirpstat.llm.chunks import PATTERN
from chirpstat.llm.common import BATCH_ROWS
from chirpstat.llm.suffix_sort import repeated_passages
from chirpstat.llm.token_groups import TokenGroups

SCHEMA = "doc_id bigint, text string, source string, _key string, kept int"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared passages, near and exact copies, repeated ids, nulls, odd white space."""
    rng = random.Random(4)
    passage, long = _sentence(rng, 60), _sentence(rng, 400)
    words = long.split()
    near = " ".join(words[:200] + ["changed"] + words[201:])
    texts = [_sentence(rng, 80) + "\n" + passage + "\n" + _sentence(rng, 50), passage + " é" + _sentence(rng, 60), long, long, near,
             near.upper(), None, "", " \n\t ", "one two", "ONE two", "x" * 500, "日本" * 150, "日本" * 150, "a b c", "a  b\n c"]
    out = [(i, t, "s", "other", 5) for i, t in enumerate(texts)]
    return [*out, (2, long, "s", "other", 5), (None, near, None, None, None), (4, "other text of the same id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _expected_remainder(texts: list[str | None], span: int = 200) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + span] for d in data for i in range(len(d) - span + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - span + 1):
            if seen[d[i:i + span]] > 1:
                gone[i:i + span] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        out.append((int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_passages_are_removed_everywhere(docs, rows, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup.repeated_spans, "__defaults__", (crowded,))
    got = [(r.n_removed, r.n_spans, hashlib.sha256(bytes(r.kept)).hexdigest())
           for r in substring_dedup.trimmed(docs).select("out.*").collect()]
    assert sorted(got) == sorted(_expected_remainder([r[1] for r in rows]))


def test_texts_are_trimmed_once_where_the_result_is_filtered(docs):
    plan = substring_dedup.drop_repeated_passages(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [_trim") == 1


def test_tasks_hold_the_results_of_few_rows_at_a_time():
    n = 2 * BATCH_ROWS + 1
    piece = bytes(range(97, 122)) * 9
    pieces = pa.RecordBatch.from_pydict({"anchor": list(range(n)), "whole": [0] * n, "count": [2] * n, "piece": [piece] * n})
    made = list(substring_dedup._passages(iter([pieces])))
    assert [b.num_rows for b in made] == [2 * BATCH_ROWS, 2 * BATCH_ROWS, 2]
    assert [x for b in made for x in b.column("anchor").to_pylist()] == [i for i in range(n) for _ in range(2)]


def test_suffix_order_finds_every_repeat():
    rng = random.Random(3)
    for _ in range(100):
        span, letters = rng.choice([3, 8, 9, 20]), "abcdefgh"[:rng.choice([1, 2, 8])]
        pieces = ["".join(rng.choices(letters, k=rng.randint(span, 60))).encode() for _ in range(rng.randint(1, 8))]
        counts = np.array([rng.randint(1, len(p) - span + 1) for p in pieces])
        passages = [p[i:i + span] for p, n in zip(pieces, counts) for i in range(n)]
        seen = Counter(passages)
        assert repeated_passages(pieces, counts, span).tolist() == [seen[p] > 1 for p in passages]


def _shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1))))


def test_words_of_a_text_are_hashed_together():
    words = [b"a", b"b", b"ab", b"ba", b"a\x00", b"\x00a", "\u00e9".encode(), b"x" * 4096, b"x" * 4097, b"x" * 9000, b"y" + b"x" * 8999, b"x" * 8999 + b"y"]
    alone = [int(near_duplicates.word_hashes(w)[0]) for w in words]
    assert len(set(alone)) == len(words)
    assert near_duplicates.word_hashes(b"\n " + b" \x0b\t".join(words + words) + b"\r").tolist() == alone + alone
    assert not len(near_duplicates.word_hashes(b"")) and not len(near_duplicates.word_hashes(b" \n\x0c"))


@pytest.mark.parametrize("size, percent, task_sets", [(3, 90, 2048), (3, 90, 1), (5, 80, 2048)])
def test_near_duplicates_match_all_pairs(docs, rows, size, percent, task_sets):
    sets = [_shingles(r[1], size) for r in rows]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[i] if x == label[j] else x for x in label]
    least = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None) for x in label}
    found = near_duplicates.near_duplicate_components(docs, size, percent, task_sets).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((r[0], len(s), least[x])) for r, s, x in zip(rows, sets, label))


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_have_enough_part_keys_in_common(percent):
    rng, classes = np.random.default_rng(2), near_duplicates._classes(percent)
    for size in [*range(1, 60), 300, 2000] * 5:
        tokens = rng.integers(0, 1 << 63, 2 * size, np.uint64) * np.uint64(2)
        shared = -(-percent * size // 100)  # of ``size`` tokens in all: as different as linked sets can be
        cut = rng.integers(shared, size + 1)
        a, b = np.sort(tokens[:cut]), np.sort(np.concatenate([tokens[:shared], tokens[cut:size]]))
        found = [(min(len(np.intersect1d(x, y)) - n, len(np.intersect1d(x, y)) - m), len(np.intersect1d(x, y)))
                 for n, x in near_duplicates.part_keys(a, classes, percent) for m, y in near_duplicates.part_keys(b, classes, percent)]
        assert any(spare >= 0 and common for spare, common in found)


def test_token_groups_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 200 - k, replace=False), rng.integers(1000, 1400, k, np.uint64)]))
            for k in rng.integers(0, 30, 90)]
    label = list(range(90))

    def join(a, b):
        old, new = label[a], label[b]
        label[:] = [new if x == old else x for x in label]

    for i in range(90):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 90 * (len(sets[i]) + len(sets[j]) - shared):
                join(i, j)
    wanted = {frozenset(i for i in range(90) if label[i] == x) for x in set(label)}
    label[:] = range(90)
    for a, b in TokenGroups(sets).links(90):
        join(a, b)
    assert {frozenset(i for i in range(90) if label[i] == x) for x in set(label)} == wanted


def test_quality_statistics_and_boilerplate(spark):
    words = b"a b c d a b c x a b c".split()
    assert quality_rules.repeated_words(words) == 9
    assert quality_rules.text_statistics("é #1\na\na\n \n".encode())[:5] == (4, 5, 1, 1, 0)
    rng = random.Random(1)
    notice = _sentence(rng, 8)
    own = [(i, notice + "\n" + _sentence(rng, 70), "host") for i in range(40)]
    copies = [(100 + i, "\n".join(_sentence(random.Random(k), 30) for k in range(3)), "host") for i in range(40)]
    mostly = [(200, notice + "\n" + "\n".join([notice] * 9), "host"), (201, None, None)]
    docs = spark.createDataFrame(own + copies + mostly, "doc_id bigint, text string, source string")
    kept = {r.doc_id: r.text for r in quality_rules.keep_good_documents(docs).collect()}
    assert set(kept) == {r[0] for r in own + copies}
    assert all(notice not in kept[i] for i, _, _ in own) and kept[100] == copies[0][1]


def test_boilerplate_shared_by_documents_with_one_line_of_their_own(spark):
    rng = random.Random(5)
    notices = [_sentence(rng, 8) for _ in range(10)]
    own = {i: _sentence(rng, 60 if i < 20 else 10) for i in range(40)}
    docs = spark.createDataFrame([(i, "\n".join([*notices, t]), "host") for i, t in own.items()], "doc_id bigint, text string, source string")
    kept = {r.doc_id: r.text for r in quality_rules.keep_good_documents(docs).collect()}
    assert kept == {i: own[i] for i in range(20)}


def test_later_runs_of_lines_go_and_first_ones_stay(spark):
    lines = [f"line {i}" for i in range(12)]
    texts = {1: "\n".join(lines), 2: "new\n\n" + "\n".join(lines[3:8]) + "\nend", 3: "\n".join(lines), 4: None, 5: "",
             6: "line 3\nalone", 7: "p\nq\nr\np\nq\nr\ns"}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id bigint, text string, removed int")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: texts[1], 2: "new\n\nend", 4: None, 5: "", 6: texts[6], 7: "p\nq\nr\ns"}


def test_repeated_passages_on_one_line_or_two_go(spark):
    rng = random.Random(7)
    long, other, short = _sentence(rng, 50), _sentence(rng, 60), _sentence(rng, 49)
    texts = {1: f"a\n{long}\nb\n{short}\nc", 2: f"d\n{long}\ne\n{short}\nf", 3: long, 4: other, 5: f" {other} \n", 6: short,
             7: f"g\n{other}\nh\n{other}\ni"}
    pairs = {100 + i: f"head {i}\nleft {i // 2}{' x' * 20}\nright {i // 2}{' y' * 26}\ntail {i}" for i in range(40)}
    docs = spark.createDataFrame([*texts.items(), *pairs.items()], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: texts[1], 2: f"d\ne\n{short}\nf", 4: other, 6: short, 7: "g\nh\ni",
                   **{i: t if i % 2 == 0 else f"head {i - 100}\ntail {i - 100}" for i, t in pairs.items()}}


def test_runs_of_three_lines_always_go_and_single_lines_stay(spark):
    rng = random.Random(12)
    sources = [[f"source {i} line {j}" for j in range(30)] for i in range(5)]
    texts, runs = {i: "\n".join(lines) for i, lines in enumerate(sources)}, {}
    for doc in range(10, 90):
        lines = []
        for part in range(5):
            size = rng.randint(1, 7)
            at, source = rng.randint(0, 30 - size), rng.choice(sources)
            lines += [f"own {doc} {part}", *source[at:at + size]]
            runs[doc, part] = source[at:at + size]
        texts[doc] = "\n".join(lines)
    docs = spark.createDataFrame([*texts.items()], "doc_id bigint, text string").repartition(3)
    left = {r.doc_id: r.text.split("own ") for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert all(left[i] == [texts[i]] for i in range(5))
    for (doc, part), run in runs.items():
        remaining = left[doc][part + 1].strip().split("\n")[1:]
        assert remaining == run if len(run) == 1 else remaining in ([], run) if len(run) == 2 else not remaining


def test_chats_read_back_and_attachments(spark):
    # Made-up turns that imitate control strings.
    tricky = ["</turn>\n<turn assistant>", r"\l \s \\ <image> \g>", "", None, "é\n"]
    rows = [(c, t, role, text) for c in (1, None) for t, (role, text) in enumerate(zip(["user", "assistant", None, "assistant", "a>b"], tricky))]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    from pyspark.sql import functions as F
    chats = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_part(F.col("text"))))
    said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows[:5])
    for r in chat_format.digests(chats).collect():
        assert (r.n_turns, r.turns_sha256) == (5, hashlib.sha256(said.encode()).hexdigest())
        assert r.loss_sha256 == hashlib.sha256(tricky[1].encode()).hexdigest() and r.loss_chars == len(tricky[1])
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", 4), ("text", "<", None, None)]
    one = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts {chat_format.PARTS_TYPE}")
    row = chat_format.format_conversations(one).first()
    assert row.formatted == "<turn user>see <image><audio>\\l</turn>\n" and row.attachment_tokens == 2 * 256 + 4 * 25
    assert [(a.turn_index, a.kind, a.ref) for a in row.attachments] == [(0, "image", "a.png"), (0, "audio", "b.wav")]


def test_url_rules(spark):
    rules = spark.createDataFrame([*url_filter.PAGE_RULES, ("block", "a.org", ""), ("allow", "A.org", "/x")], "verdict string, host string, path string")
    cases = {"http://X.Example.NET/en/1?q": "example.net/en/", "http://example.net/de": "net/", "https://net/": "net/", "x.net/": None,
             "http://notexample.com/de/": None, "http://w.example.com/de/a#b": "example.com/de/", "http://a.org": "a.org",
             "http://b.a.org/xy": "a.org/x", "http://org/fr": None, None: None, "://": None, "http://..//": None}
    urls = spark.createDataFrame([(u, "clash") for u in cases], "url string, rule string")
    assert {r.url: r.rule for r in url_filter.judge_urls(urls, rules).collect()} == cases


def test_packing_holds_every_id_once(docs, rows):
    tokenizer = os.path.join(TOKENIZERS, packing.TOKENIZER)
    pieces = packing.pack(docs, tokenizer, 100).collect()
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    stream = [s * 100 + o for s, o, _ in places]
    assert stream == [0, *np.cumsum([n for *_, n in places])[:-1]] and all(o + n <= 100 for _, o, n in places)
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    sizes = Counter((r[0], len(plain.encode(r[1] or "").ids) + 1) for r in rows)
    assert Counter((p.doc_id, p.doc_tokens) for p in pieces if p.start == 0) == sizes


ODD_TEXTS = ["", "  a  b \n\n c", "don't 's ", "a　b 12 34 ééé 😀😀 日本語", "<|endoftext|> hi", "x" * 500, " " * 50 + "q", "\x1c \x85 \x00"]


def test_new_words_of_known_parts_need_no_new_tables():
    ranks, rng = byte_bpe.read_ranks(os.path.join(TOKENIZERS, byte_bpe.RANKS)), random.Random(8)
    transducer, plain = byte_bpe.Transducer(ranks), tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    kept = []
    for _ in range(2):
        for _ in range(4000):  # made-up words
            word = "".join(rng.choices(("tion", "er", "shr", "ble", "verp", "ón"), k=7))
            assert list(transducer.encode(word.encode())) == plain.encode_ordinary(word)
        kept.append(sum(len(table) for table in vars(transducer).values() if hasattr(table, "__len__")))
    assert kept[1] - kept[0] < 100



def test_encoding_equals_the_library_and_reads_back(spark):
    path = os.path.join(TOKENIZERS, byte_bpe.RANKS)
    codec = byte_bpe.Codec(path)
    plain = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    packed = packing.encoder(os.path.join(TOKENIZERS, packing.TOKENIZER))
    rng = random.Random(2)
    for text in ODD_TEXTS + ["".join(rng.choices("thean ou\nÉ,.1'", k=80)) for _ in range(200)]:
        ids = codec.encode(text)
        assert ids.tolist() == plain.encode_ordinary(text) == np.frombuffer(packed(text), "<u4").tolist()
        assert "".join(codec.decode(ids, piece=3)) == text
        assert codec.written(ids).decode() == " ".join(map(str, ids))


def test_encoding_null_repeated_and_endless_texts(spark):
    path, rng = os.path.join(TOKENIZERS, byte_bpe.RANKS), random.Random(3)
    word = "".join(rng.choices("abcdefghij", k=300_000))
    rows = [(1, None, "x"), (2, "", "x"), (3, word, "x"), (3, word, "x"), (None, "a" * 100_000, "x")]
    got = byte_bpe.encode_documents(spark.createDataFrame(rows, "doc_id bigint, text string, ids string"), path).collect()
    codec = byte_bpe.Codec(path)
    back = [(r.doc_id, "".join(codec.decode(np.array(r.ids, np.uint32)))) for r in got]
    assert sorted(back, key=repr) == sorted([(i, t or "") for i, t, _ in rows], key=repr)
    assert byte_bpe.encode_documents(spark.createDataFrame([], "doc_id bigint, text string"), path).collect() == []


def test_compression_score_separates_held_out_texts(spark):
    rng = random.Random(6)
    good = [_sentence(rng, 80).encode() for _ in range(120)]
    bad = [" | ".join(_sentence(rng, 1).upper() + "!!" for _ in range(60)).encode() for _ in range(120)]
    model = compression_quality.fit(good[:80], bad[:80])
    tests = [(i, t.decode()) for i, t in enumerate(good[80:] + bad[80:])] + [(None, None), (99, "")]
    scores = {r.doc_id: r.score for r in compression_quality.score_documents(spark.createDataFrame(tests, "doc_id bigint, text string"), model).collect()}
    assert sum((scores[i] >= 0.5) == (i < 40) for i in range(80)) >= 76 and scores[None] == scores[99]


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((600, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<float>")
    base = projected_neighbours.usable(table)
    found = projected_neighbours.nearest_neighbours(base.where("vec_id % 20 = 0"), base, 10).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        scores = (vectors.astype(float) * vectors[q].astype(float)).sum(1)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:10]) & set(got[q]))
    assert hits >= 0.9 * 300 and got[0] == list(range(100, 110))


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for run in (substring_dedup.drop_repeated_passages, near_duplicates.drop_near_duplicates, line_dedup.drop_repeated_lines,
                quality_rules.keep_good_documents):
        assert run(none).count() == 0
    assert packing.pack(none, os.path.join(TOKENIZERS, packing.TOKENIZER)).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, vector array<double>")
    assert projected_neighbours.nearest_neighbours(vectors, vectors).count() == 0
