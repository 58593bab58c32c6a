"""Remove passages that occur more than once in the corpus, byte by byte.

Every byte covered by a ``SPAN``-byte string that also starts elsewhere is removed, in
all its places; overlaps count, and matches never cross documents.

A suffix array of the whole corpus would be many times its size. Equal passages share
an anchor (see ``anchors``), so only runs of passages whose anchor occurs twice are looked
at. Where all runs of an anchor are equal, they are repeated as a whole. The others
are cut out of their texts, distinct ones only, and dealt by anchor into blocks of
bounded size. Each block sorts its suffixes in two stages, and adjacent common
prefixes show the repeated passages. Anchors with too many runs for one block, such as
those of a passage in a third of all documents, are resolved by counting their
passages' digests, which Spark pre-aggregates and spreads evenly.

A null text is empty. Rows alike in id and text are separate documents, so they
repeat each other. Texts shorter than ``SPAN`` bytes are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from chirpstat.llm.anchors import SPAN, anchored_runs
from chirpstat.llm.common import carried, lean, restored, return_memory, row_key, stored
from chirpstat.llm.suffix_sort import repeated_passages
from chirpstat.sources.tables import read_table

BLOCK_BYTES = 4 << 20  # most text whose suffixes one task sorts together
CROWDED = 20_000  # runs of one anchor beyond which its passages are counted instead


@lean
def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchored_runs(t.as_py()) for t in batch.column("text")]
        ends = np.cumsum([0] + [f.shape[1] for f in found]).astype(np.int32)
        columns = np.concatenate(found, 1) if found else np.empty((4, 0), np.int64)
        lists = [pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns]
        yield pa.RecordBatch.from_arrays([batch.column("_key"), *lists], names=["_key", "anchor", "whole", "at", "count"])


def _squeezed(texts: pa.Array) -> pa.Array:
    press = zstd.ZstdCompressor(level=3)
    out = pa.array([press.compress(t.as_py() or b"") for t in texts], pa.binary())
    return_memory()
    return out


def squeezed(text: Column) -> Column:
    """A text as compressed bytes, for shuffles that only carry it."""
    return F.arrow_udf(_squeezed, BinaryType())(text.cast("binary"))


@lean
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of wanted runs, out of their documents' texts."""
    unpress = zstd.ZstdDecompressor()
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column("_text"), batch.column("runs")):
            text = unpress.decompress(text.as_py())
            rows += [(r["anchor"], r["whole"], r["crowded"], r["count"], text[r["at"]:r["at"] + r["count"] + SPAN - 1]) for r in runs.as_py()]
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary())
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["anchor", "whole", "crowded", "count", "piece"])


def _stretches(marks: np.ndarray) -> list[tuple[int, int]]:
    """Starts and sizes of the runs of true values."""
    edges = np.flatnonzero(np.diff(marks.astype(np.int8), prepend=0, append=0))
    return [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]


def _sort_block(pieces: pd.DataFrame) -> pd.DataFrame:
    """Repeated stretches of passages in each piece of one block."""
    counts = pieces["count"].to_numpy()
    marks = repeated_passages(list(pieces["piece"]), counts, SPAN)
    rows = [(anchor, whole, *stretch)
            for anchor, whole, own in zip(pieces["anchor"], pieces["whole"], np.split(marks, np.cumsum(counts)[:-1]))
            for stretch in _stretches(own)]
    return_memory()
    return pd.DataFrame(rows, columns=["anchor", "whole", "skip", "size"])


@lean
def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of every passage of the pieces."""
    for batch in batches:
        rows = [(anchor, whole, skip, blake2b(piece[skip:skip + SPAN], digest_size=16).digest())
                for anchor, whole, count, piece in zip(*(batch.column(c).to_pylist() for c in ("anchor", "whole", "count", "piece")))
                for skip in range(count)]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "whole", "skip", "digest"])


def repeated_spans(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Byte spans to remove, as ``_key`` and ``spans`` (unsorted starts and sizes)."""
    texts = docs.where(F.octet_length("text") >= SPAN)
    runs = stored(texts.select(row_key().alias("_key"), F.col("text").cast("binary").alias("text")).mapInArrow(
        _runs, "_key binary, anchor array<bigint>, whole array<bigint>, at array<bigint>, count array<bigint>"), "anchors")
    flat = runs.select("_key", F.inline(F.arrays_zip("anchor", "whole", F.col("at").cast("array<int>").alias("at"),
                                                     F.col("count").cast("array<int>").alias("count"))))
    shared = (flat.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("whole") == F.max("whole")).alias("alike"))
              .where("n > 1").select("anchor", "alike", (F.col("n") > crowded).alias("crowded")))
    hits = stored(flat.join(shared, "anchor"), "shared-anchors")
    mixed = hits.where("NOT alike")
    distinct = mixed.groupBy("anchor", "whole", "crowded").agg(F.count("*").alias("n"), F.min(F.struct("_key", "at", "count")).alias("one"))
    wanted = distinct.groupBy("one._key").agg(F.collect_list(F.struct(
        "anchor", "whole", "crowded", F.col("one.at").alias("at"), F.col("one.count").alias("count"))).alias("runs"))
    pieces = stored(texts.select(row_key().alias("_key"), squeezed(F.col("text")).alias("_text")).join(wanted, "_key").select("_text", "runs")
                    .mapInArrow(_cut, "anchor bigint, whole bigint, crowded boolean, count bigint, piece binary"), "pieces")
    blocks = 1 + pieces.count() * 2 * SPAN // BLOCK_BYTES
    sorted_ = (pieces.where("NOT crowded").withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks))).groupBy("block")
               .applyInPandas(_sort_block, "anchor bigint, whole bigint, skip int, size int"))
    digests = pieces.where("crowded").mapInArrow(_passages, "anchor bigint, whole bigint, skip bigint, digest binary")
    again = digests.groupBy("digest").count().where("count > 1").select("digest")
    counted = digests.join(again, "digest").select("anchor", "whole", F.col("skip").cast("int"), F.lit(1).alias("size"))
    copies = distinct.where("n > 1").select("anchor", "whole", F.lit(0).alias("skip"), F.col("one.count").alias("size"))
    parts = sorted_.unionByName(counted).unionByName(copies)
    found = (hits.where("alike").select("_key", "at", "count")
             .unionByName(mixed.join(parts, ["anchor", "whole"]).select("_key", (F.col("at") + F.col("skip")).alias("at"), F.col("size").alias("count"))))
    return found.groupBy("_key").agg(F.collect_list(F.struct("at", "count")).alias("spans"))


def _trim(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the bytes of their spans, with the bytes and runs removed."""
    unpress, rows = zstd.ZstdDecompressor(), []
    for text, own in zip(texts, spans):
        text = unpress.decompress(text.as_py())
        if not own.is_valid:
            rows.append({"kept": text, "n_removed": 0, "n_spans": 0})
            continue
        edges = np.zeros(len(text) + 1, np.int64)
        at, count = (own.values.field(name).to_numpy() for name in ("at", "count"))
        np.add.at(edges, at, 1)
        np.add.at(edges, at + count + SPAN - 1, -1)
        gone = np.cumsum(edges[:-1]) > 0
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        rows.append({"kept": kept, "n_removed": len(text) - len(kept), "n_spans": len(_stretches(gone))})
    out = pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))
    rows.clear()
    return_memory()
    return out


def trimmed(docs: DataFrame) -> DataFrame:
    """Carried rows without their text, and ``out``: ``kept`` bytes, ``n_removed``, ``n_spans``."""
    packed = carried(docs).select("_key", squeezed(F.col("_row.text")).alias("_text"),
                                  F.struct(*(F.col(f"_row.`{c}`") for c in docs.columns if c != "text")).alias("_row"))
    # Otherwise a filter on the result would trim every text a second time, in another Python worker.
    trim = F.arrow_udf(_trim, "kept binary, n_removed bigint, n_spans bigint").asNondeterministic()
    return packed.join(repeated_spans(docs), "_key", "left").select("_row", trim("_text", "spans").alias("out"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with texts free of repeated passages; documents with nothing left go.

    A character that lost some of its bytes is replaced by U+FFFD. A null text becomes empty.
    """
    left = trimmed(docs).where("out.n_removed = 0 OR octet_length(out.kept) > 0")
    return restored(left, docs.columns, F.make_valid_utf8(F.col("out.kept").cast("string")))


def document_remainders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte passages."""
    out = trimmed(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return out.select("_row.doc_id", (F.octet_length("out.kept") + F.col("out.n_removed")).alias("n_bytes"), "out.n_removed",
                      "out.n_spans", F.sha2("out.kept", 256).alias("kept_sha256"))
