"""How much the vocabularies of a language's sources differ, and in which terms.

A term is a run of letters A-Z or non-ASCII characters, with A-Z lower-cased. A language
keeps the terms that at least ``LEAST_DOCS`` of its documents hold. Each source's share of
a term, smoothed so that no share is zero, is a whole number of billionths. The
divergence of share ``p`` from ``q`` is ``floor((p - q)**2 / q)``; all arithmetic is exact.

Every unordered pair of sources is one task. It co-groups their sorted arrays of term ids
and counts, finds common terms by a galloping search for the shorter array in the longer one,
and prices common, one-sided and absent terms in both directions. Arrays are cut into
blocks of terms, whose sums are added up, so that no task holds a whole vocabulary.
Documents are counted in each task before anything is shuffled.

Null texts, languages and sources count as empty strings. Repeated rows are each counted. A
source without kept terms still has shares. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpstat.llm.common import stored
from chirpstat.sources.tables import read_table

LEAST_DOCS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
BLOCK_TERMS = 1 << 20  # kept terms of a language that one task compares
HELD_TERMS = 2_000_000  # counters that a task holds before it passes them on

# ASCII letters in lower case and all other bytes of non-ASCII characters; the rest separates terms.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term of the rows of one task."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            among = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms.keys(), pa.binary()),
                 pa.array(terms.values(), pa.int64()), pa.array(map(among.__getitem__, terms), pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        uses.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = text.translate(_FOLDED).split()
            uses[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, uses.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def kept_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``lang, source, term, n`` of the kept terms, with ``term_id`` and the language's ``lang_n``.

    ``first`` marks one row of each term of a language.
    """
    term = Window.partitionBy("lang", "term")
    return (docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
            .mapInArrow(_tallies, "lang string, source string, term binary, n bigint, docs bigint")
            # Dealt by term, one shuffle serves the sums per source and those per language.
            .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("row", F.monotonically_increasing_id())
            .withColumns({"term_id": F.min("row").over(term), "lang_n": F.sum("n").over(term), "lang_docs": F.sum("docs").over(term)})
            .where(F.col("lang_docs") >= least_docs)
            .select("lang", "source", F.col("term").cast("string").alias("term"), "n", "term_id", "lang_n", (F.col("row") == F.col("term_id")).alias("first")))


def _share(n: Column, total: Column) -> Column:
    """Smoothed share in billionths; ``total`` counts all occurrences and kept terms."""
    return 1 + F.call_function("div", (n + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)"), total.cast("decimal(19,0)"))


def _shares(n: np.ndarray | int, total: int) -> np.ndarray:
    """The same for arrays, by long division, as the product could exceed 64 bits."""
    rest, share = np.asarray(n, np.int64) + 1, 0
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return 1 + share


def divergences(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], terms: int) -> tuple[int, int]:
    """Divergence of ``a`` from ``b`` and of ``b`` from ``a`` over a vocabulary of ``terms``.

    Each side is its sorted term ids, their counts and its total.
    """
    if not terms:
        return 0, 0
    if len(a[0]) > len(b[0]):
        return divergences(b, a, terms)[::-1]
    at = np.searchsorted(b[0], a[0])
    common = at < len(b[0])
    common[common] = b[0][at[common]] == a[0][common]
    rest = np.ones(len(b[0]), bool)
    rest[at[common]] = False
    of_a, of_b, no_a, no_b = _shares(a[1], a[2]), _shares(b[1], b[2]), _shares(0, a[2]), _shares(0, b[2])
    absent = terms - len(a[0]) - rest.sum()
    sides = [(of_a[common], of_b[at[common]], 1), (of_a[~common], no_b, 1), (no_a, of_b[rest], 1), (no_a, no_b, absent)]
    price = lambda p, q: int(np.sum((p - q) ** 2 // q))
    return sum(price(p, q) * times for p, q, times in sides), sum(price(q, p) * times for p, q, times in sides)


def _packed(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("term_id")
    ids, n = rows["term_id"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    data = zstd.compress(np.diff(ids, prepend=0).tobytes() + n.tobytes())
    return rows.iloc[:1][["lang", "source", "block"]].assign(terms=[data])


def _unpacked(data: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    steps, n = np.frombuffer(zstd.decompress(data) if data else b"", np.int64).reshape(2, -1)
    return np.cumsum(steps), n


def _compared(left: pa.Table, right: pa.Table) -> pa.Table:
    (a,), (b,) = left.to_pylist(), right.to_pylist()
    values = divergences((*_unpacked(a["terms"]), a["total"]), (*_unpacked(b["terms"]), b["total"]), a["size"])
    return pa.table({"lang": [a["lang"]] * 2, "source": [a["source"], b["source"]], "item": [b["source"], a["source"]],
                     "value": pa.array(values, pa.int64())})


def source_pairs(kept: DataFrame, groups: DataFrame, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``lang, source, item, value``: divergence of every source from every other one of its language.

    ``groups`` has ``lang``, ``source``, its ``total`` and the language's number of ``kept`` terms.
    """
    blocks = 1 + (groups.agg(F.max("kept")).first()[0] or 0) // block_terms
    kept = kept.withColumn("block", F.pmod(F.xxhash64("term_id"), F.lit(blocks)).cast("int"))
    arrays = kept.select("lang", "source", "block", "term_id", "n").groupBy("lang", "source", "block").applyInPandas(
        _packed, "lang string, source string, block int, terms binary")
    sizes = kept.where("first").groupBy("lang", "block").agg(F.count("*").alias("size"))
    every = groups.select("lang", "source", "total", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sides = stored(every.join(sizes, ["lang", "block"], "left").join(arrays, ["lang", "source", "block"], "left").fillna(0, ["size"]), "source-terms")
    names = groups.select("lang", F.col("source").alias("a"))
    pairs = names.join(names.withColumnRenamed("a", "b"), "lang").where("a < b")
    task = ["lang", "a", "b", "block"]
    left = pairs.join(sides.withColumn("a", F.col("source")), ["lang", "a"])
    right = pairs.join(sides.withColumn("b", F.col("source")), ["lang", "b"])
    right = right.toDF(*right.columns)  # columns of its own, as both sides stem from the same tables
    return (left.groupBy(task).cogroup(right.groupBy(task)).applyInArrow(_compared, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_terms(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the terms that a source uses more than its language does."""
    known = kept.join(groups, ["lang", "source"])
    shares = known.select("lang", "source", F.col("term").alias("item"), _share(F.col("n"), F.col("total")).alias("p"),
                          _share(F.col("lang_n"), F.col("lang_total")).alias("q"))
    return shares.where("p > q").select(
        "lang", "source", "item", F.expr("((p - q) * (p - q)) div q").alias("value"))


def divergence_audit(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: other sources by divergence, and the most telling terms."""
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = stored(kept_terms(docs, least_docs), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("kept"))
    own = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
              .select("lang", "source", "kept", *((F.col(c) + F.col("kept")).alias(c) for c in ("total", "lang_total"))))
    groups = stored(groups, "source-totals")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs, terms = (rows.withColumn("rank", F.row_number().over(best)) for rows in (source_pairs(kept, groups, block_terms), source_terms(kept, groups)))
    return (pairs.withColumn("part", F.lit("pair")).unionByName(terms.where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence among the sources of the stored documents, and their most telling terms."""
    return divergence_audit(read_table(spark, sf_dir, "documents"))
