"""Quality rules for documents: text statistics and lines that a whole host repeats.

A line that many documents of one host share is boilerplate: navigation, notices,
footers. Lines are normalised and hashed, and for every host and line the distinct
documents are counted. Lines above the limits are removed, and a document that
loses most of its words with them is rejected, as is one that fails the statistics.

Copies of a document must not make its own lines look like boilerplate. Documents
are therefore counted by a digest of all their line hashes, which copies share.
Documents that differ in any line count separately: notices around one line of a
document's own are what the limits are for, however much such documents have in common.

A null text has no words and fails. A null host is a host of its own. Rows alike in id
and text get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chirpstat.llm.common import carried, lean, restored, row_key, stored
from chirpstat.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LINE_DOCS = 20  # a line in fewer distinct documents of a host is never boilerplate
MAX_LINE_SHARE = 0.02  # of the host's distinct documents
MIN_KEPT_SHARE = 0.3  # of a document's words, after its boilerplate is gone

SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = bytes(range(0x80, 0xC0)) + b" \t\n\r\x0b\x0c"  # UTF-8 continuation bytes and white space
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(seen) + ids[1:]
    if len(seen) >= 1 << 21:  # the three ids would not fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    again = np.zeros(len(words) + 2, bool)
    again[2:-2] = count[window] > 1
    return int((again[2:] | again[1:-1] | again[:-2]).sum())


def line_hash(line: bytes) -> int:
    """Signed 64-bit hash of a line in lower case with single spaces."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(b" ".join(line.lower().split()))).astype(np.int64))


def text_statistics(text: bytes | None) -> tuple:
    """The statistics of one text, its distinct line hashes with their words, and a digest of all its lines."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    sizes: dict[int, int] = {}
    hashes = [line_hash(line) for line in lines]
    for h, line in zip(hashes, lines):
        sizes[h] = sizes.get(h, 0) + len(line.split())
    digest = int(np.uint64(xxhash.xxh3_64_intdigest(np.array(hashes, np.int64).tobytes())).astype(np.int64))
    return (len(words), len(text.translate(None, _NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), list(sizes), list(sizes.values()), digest)


@lean
def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 5 + [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
    for batch in batches:
        rows = [text_statistics(t.as_py()) for t in batch.column("text")]
        made = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
        kept = [batch.column(n) for n in ("_key", "doc_id", "_host")]
        yield pa.RecordBatch.from_arrays(kept + made, names=["_key", "doc_id", "_host", *STATISTICS, "_hashes", "_words", "_digest"])


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Statistics and verdict per row of ``docs`` (``doc_id``, ``text`` and the host).

    Returns ``doc_id``, the statistics, ``base_failed``, ``n_boilerplate_words``,
    ``kept``, and ``_key`` with ``_removed``, the hashes of lines to delete.
    """
    measured = stored(
        docs.select(row_key().alias("_key"), "doc_id", F.coalesce(F.col(host), F.lit("")).alias("_host"),
                    F.col("text").cast("binary").alias("text"))
        .mapInArrow(_measure, "_key binary, doc_id bigint, _host string, " + ", ".join(f"{s} bigint" for s in STATISTICS)
                    + ", _hashes array<bigint>, _words array<bigint>, _digest bigint"), "line-hashes")
    hosts = measured.groupBy("_host").agg(F.count_distinct("_digest").alias("host_docs"))
    common = (measured.select("_host", "_digest", F.explode("_hashes").alias("hash")).groupBy("_host", "hash")
              .agg(F.count_distinct("_digest").alias("n")).where(F.col("n") >= MIN_LINE_DOCS)
              .join(hosts, "_host").where(F.col("n") > MAX_LINE_SHARE * F.col("host_docs")).select("_host", "hash"))
    lines = measured.select("_key", "_host", F.inline(F.arrays_zip(F.col("_hashes").alias("hash"), F.col("_words").alias("words"))))
    removed = (lines.join(common, ["_host", "hash"]).groupBy("_key")
               .agg(F.collect_set(F.struct("hash", "words")).alias("_lost")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    lost = F.coalesce(F.aggregate("_lost", F.lit(0).cast("bigint"), lambda n, x: n + x["words"]), F.lit(0))
    return (measured.drop("_hashes", "_words", "_digest", "_host").join(removed, "_key", "left")
            .withColumns({"base_failed": failed, "n_boilerplate_words": lost, "_removed": F.col("_lost.hash")})
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("n_words") - F.col("n_boilerplate_words") >= MIN_KEPT_SHARE * F.col("n_words")))
            .drop("_lost"))


@F.udf(StringType(), useArrow=True)
def without_lines(text: str | None, removed: list[int] | None) -> str | None:
    """A text without the lines whose hashes are listed."""
    if not text or not removed:
        return text
    gone = set(removed)
    return "\n".join(line for line in text.split("\n") if not line.strip() or line_hash(line.encode()) not in gone)


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without rejected documents, and without boilerplate lines in the others."""
    good = judge_documents(docs, host).where("kept").select("_key", "_removed").dropDuplicates(["_key"])
    text = F.when(F.size("_removed") > 0, without_lines("_row.text", "_removed")).otherwise(F.col("_row.text"))
    return restored(carried(docs).join(good, "_key"), docs.columns, text)


def document_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "n_boilerplate_words")
