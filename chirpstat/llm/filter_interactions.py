"""How text filters interact: what each removes, in every order of applying them.

The filters that a document fails form a set. The states of filtering are the subsets of
filters applied so far, a lattice whose edges each add one filter. An edge removes the
documents that fail its filter and none applied before. Counting paths forwards from the
empty subset and backwards from the full one tells how many orders use an edge. These
numbers weight the removals to a filter's Shapley share, and every order reads its
steps from the same edges. Documents are counted once per part and set of failed
filters, so the lattice costs the same for any number of them.

A null text counts as empty, a null source as the empty string. A document without an id
has no labels and repeats no earlier one. Rows alike in id and text are each counted.
If an id has several labels, it is good or toxic when any of them says so.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstat.llm.common import stored
from chirpstat.sources.tables import read_table

FILTERS = "ABCDE"
FEW_WORDS = 200
DISTINCT_PERCENT = 50
CAPITAL_PERCENT = 2
SIGNS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = ("documents", "good", "toxic")
STEPS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
         "good_lost bigint, toxic_lost bigint, shapley bigint")


class Lattice:
    """Subsets of filters as bit sets, the edges between them, and the paths through each."""

    def __init__(self, filters: str):
        full = (1 << len(filters)) - 1
        self.filters = filters
        self.edges = [(state, f) for state in range(full + 1) for f in range(len(filters)) if not state >> f & 1]
        reaching, leaving = np.zeros(full + 1, np.int64), np.zeros(full + 1, np.int64)
        reaching[0] = leaving[full] = 1
        for state, f in self.edges:  # smaller states come first
            reaching[state | 1 << f] += reaching[state]
        for state, f in reversed(self.edges):
            leaving[state] += leaving[state | 1 << f]
        self.orders_through = np.array([reaching[state] * leaving[state | 1 << f] for state, f in self.edges])
        failed = np.arange(full + 1)[:, None]
        before, adds = np.array(self.edges).T
        self.passes_before = failed & before == 0
        self.removed_by = self.passes_before & (failed >> adds & 1 == 1)
        number = {edge: i for i, edge in enumerate(self.edges)}
        self.orders = ["".join(order) for order in permutations(filters)]
        self.steps = np.array([[number[sum(1 << filters.index(x) for x in order[:i]), filters.index(order[i])]
                                for i in range(len(order))] for order in self.orders])

    def audit(self, counts: np.ndarray) -> pd.DataFrame:
        """Every step of every order, from the counts by set of failed filters (a row per set)."""
        removed, adds = self.removed_by.T.astype(np.int64) @ counts, np.array(self.edges)[:, 1]
        shares = np.array([removed[adds == f, 0] @ self.orders_through[adds == f] for f in range(len(self.filters))])
        failing = np.array([counts[np.arange(len(counts)) >> f & 1 == 1, 0].sum() for f in range(len(self.filters))])
        alone = counts[1 << np.arange(len(self.filters)), 0]
        at = self.steps.ravel()
        f = adds[at]
        return pd.DataFrame({
            "filter_order": np.repeat(self.orders, len(self.filters)), "step": np.tile(np.arange(1, len(self.filters) + 1), len(self.orders)),
            "kept": (self.passes_before.T.astype(np.int64) @ counts[:, 0] - removed[:, 0])[at], "removed": removed[at, 0],
            "redundant": failing[f] - removed[at, 0], "unique_fails": alone[f],
            "good_lost": removed[at, 1], "toxic_lost": removed[at, 2], "shapley": shares[f]})


def failed_by_text(text: bytes, n_chars: int) -> int:
    """Bit set of the filters that a text fails by itself; bits follow ``FILTERS``."""
    words = text.split()
    return (int(len(words) < FEW_WORDS)
            | (100 * len(set(words)) < DISTINCT_PERCENT * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, CAPITALS))) > CAPITAL_PERCENT * n_chars) << 2
            | (len(text) != len(text.translate(None, SIGNS))) << 3)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes = batch.column("text").to_pylist(), batch.column("n_chars").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(map(failed_by_text, texts, sizes), pa.int32()),
             pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary())], names=["doc_id", "part", "failed", "digest"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and the set of failed filters of every document, repeated texts included."""
    text = F.coalesce("text", F.lit(""))
    judged = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.cast("binary").alias("text"), F.length(text).alias("n_chars"))
                    .mapInArrow(_judged, "doc_id bigint, part string, failed int, digest binary"), "failed-filters")
    # Joined by text and id, so a text that very many documents share is no hot key.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (judged.join(first, ["digest", "doc_id"], "left")
            .select("doc_id", "part", F.when(repeats, F.col("failed").bitwiseOR(1 << FILTERS.index("E"))).otherwise(F.col("failed")).alias("failed")))


def filter_interactions(failed: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part, order of ``filters`` and step: what is kept, removed and lost.

    ``failed`` has ``doc_id``, ``part`` and ``failed``, a bit set. There is a row for
    every order, so the number of filters should stay below eight.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    sums = (failed.join(marks, "doc_id", "left").groupBy("part", "failed")
            .agg(F.count("*").alias("documents"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS[1:])))

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(filters), len(COUNTS)), np.int64)
        counts[rows["failed"]] = rows[list(COUNTS)]
        steps = Lattice(filters).audit(counts)
        steps.insert(0, "part", rows["part"].iloc[0])
        return steps

    return sums.groupBy("part").applyInPandas(audit, STEPS)


def source_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interactions of the five filters within every source of the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return filter_interactions(failed_filters(docs), read_table(spark, sf_dir, "labels"))
