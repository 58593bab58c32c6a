"""Delete runs of lines that repeat an earlier place in the corpus.

Fingerprints are chosen by winnowing: of every ``WINDOW`` successive pairs of neighbouring
lines, the pair with the smallest hash is one. A repeated run of ``WINDOW + 1`` lines or more
thus has a fingerprint in common with its first occurrence, wherever it stands. Passages of ``LONG`` words or
more on one line or two are fingerprints by themselves. Each later position of a fingerprint is
joined with its first one in the corpus (by document id, then position). The match is extended both ways while the
lines agree, at most to where the next fingerprint of the run must lie, and its lines are
deleted. A short line alone, such as a heading, may repeat. Of equal lines the first one always stays.

Blank lines belong to the line before them, and surrounding white space is ignored
when lines are compared. A null text stays null. Rows alike in id and text are one
document and lose the same lines. Only DataFrame functions are used. Each row between
the stages is one fingerprint, so a passage that a third of the corpus shares is spread over
tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstat.llm.common import WORD, carried, restored, row_key, stored
from chirpstat.sources.tables import read_table

WINDOW = 2  # pairs of lines of which the one with the smallest hash is a fingerprint
LONG = 50  # words from which one or two lines are a passage by themselves


def lines_of(text: Column) -> Column:
    """Lines with their line ends, each together with the blank lines after it."""
    return F.split(text, r"(?<=\n)(?=[^\n])")


def _fingerprints(lines: DataFrame) -> DataFrame:
    """``_key, doc_id, a, b, pos, size`` of every fingerprint, with the hashes of the lines ``before`` and ``after`` it."""
    at = lambda name, i: F.when(i >= 0, F.get(name, i))
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    pair = lambda i: F.when(F.get("lines", i + 1).isNotNull(), F.xxhash64(F.get("lines", i), F.get("lines", i + 1)))
    lines = lines.select("*", F.transform(places, pair).alias("pairs"))

    def smallest(i: Column) -> Column:
        """Whether a pair has the smallest hash of a window that holds it; windows end with the text."""
        windows = [[at("pairs", i + (j - k)) for j in range(WINDOW) if j != k] for k in range(WINDOW)]
        least = lambda others: F.least(*others, F.lit((1 << 63) - 1), F.lit((1 << 63) - 1))
        return F.greatest(*(F.get("pairs", i) <= least(others) for others in windows), F.lit(False))

    def mark(i: Column, size: int, second: Column) -> Column:
        return F.struct(i.alias("pos"), F.lit(size).alias("size"), F.get("lines", i).alias("a"), second.alias("b"),
                        at("lines", i - 1).alias("before"), F.get("lines", i + size).alias("after"))

    long_pair = lambda i: F.get("words", i) + F.get("words", i + 1) >= LONG
    pairs = F.filter(places, lambda i: F.get("pairs", i).isNotNull() & (smallest(i) | long_pair(i)))
    alone = F.filter(places, lambda i: F.get("words", i) >= LONG)
    # A long line alone has itself as second line, with the sign turned.
    marks = F.concat(F.transform(pairs, lambda i: mark(i, 2, F.get("lines", i + 1))), F.transform(alone, lambda i: mark(i, 1, F.bitwise_not(F.get("lines", i)))))
    return lines.select("_key", "doc_id", F.inline(marks))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Positions (from 0) of the lines to delete, as ``_key`` and ``removed``."""
    trimmed = F.transform(lines_of(F.col("text")), lambda x: F.trim(x, F.lit(" \t\r\n")))
    # A line has fewer words than characters, so only longer ones are counted.
    n_words = F.transform("trimmed", lambda x: F.when(F.length(x) < LONG, F.size(F.split(x, " "))).otherwise(F.regexp_count(x, F.lit(WORD))))
    hashed = docs.where(F.col("text").isNotNull()).select(row_key().alias("_key"), "doc_id", trimmed.alias("trimmed"))
    hashed = hashed.select("_key", "doc_id", F.transform("trimmed", lambda x: F.xxhash64(x)).alias("lines"), n_words.alias("words"))
    marks = stored(_fingerprints(hashed), "line-fingerprints")
    first = (marks.groupBy("a", "b").agg(F.min(F.struct("doc_id", "_key", "pos", "before", "after")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("a", "b", "first"))
    # Stored, so that the join can split a fingerprint that very many documents share.
    later = marks.join(stored(first, "first-fingerprints"), ["a", "b"]).where("_key != first._key OR pos != first.pos")
    start = F.col("pos") - F.coalesce((F.col("before") == F.col("first.before")).cast("int"), F.lit(0))
    end = F.col("pos") + F.col("size") - 1 + F.coalesce((F.col("after") == F.col("first.after")).cast("int"), F.lit(0))
    return later.select("_key", F.explode(F.sequence(start, end)).alias("line")).groupBy("_key").agg(F.collect_set("line").alias("removed"))


def _marked(docs: DataFrame) -> DataFrame:
    """Carried rows with their ``lines`` and the positions ``removed`` from them, if any."""
    return carried(docs).join(repeated_lines(docs), "_key", "left").withColumn("lines", lines_of(F.col("_row.text")))


def _remaining() -> Column:
    """The text without its removed lines."""
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    return F.when(F.size("removed") > 0, F.array_join(F.transform(left, lambda i: F.get("lines", i)), "")).otherwise(F.col("_row.text"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated runs of lines; documents that consist of them alone go."""
    left = _marked(docs).where("removed IS NULL OR size(removed) < size(lines)")
    return restored(left, docs.columns, _remaining())


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its repeated runs of lines deleted."""
    count = lambda c: F.coalesce(F.size(c), F.lit(0)).cast("bigint")
    return _marked(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "_row.doc_id", count("lines").alias("n_lines"), count("removed").alias("n_removed_lines"), _remaining().alias("text"))
