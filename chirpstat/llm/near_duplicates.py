"""Groups of near-duplicate documents by exact Jaccard similarity of word shingles.

Two documents are linked when their sets of ``SHINGLE``-word shingles have a similarity
of ``PERCENT`` or more; linked documents form components.

Linked sets differ in few shingles. If the range of shingle hashes is cut into more
parts than that, some parts are equal in both. Each set thus gets one key per part, and
linked sets have at least a known number of keys in common. Sets that share fewer with all
others, by chance or through a common passage, have no links and are left out, which is repeated as it lowers the
counts of others. Sets connected by the remaining keys are a group of similar documents. Within a group a token-group matrix (see
``token_groups``) finds the links. Groups too large for a task are compared in pairs
of blocks.

Words are separated by ASCII white space and A-Z are lower-cased. A text with fewer
words than a shingle is one shingle; a text without words, or null, has none and is
linked with nothing. Equal sets are compared once; they are told apart by 63 bits of a
hash. Ids may repeat or be null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstat.llm.anchors import mix
from chirpstat.llm.common import carried, lean, restored, return_memory, row_key, stored
from chirpstat.llm.components import connected_components
from chirpstat.llm.substring_dedup import squeezed
from chirpstat.llm.token_groups import TokenGroups
from chirpstat.sources.tables import read_table

SHINGLE = 5
PERCENT = 80
SPARE = 8  # for so many parts in which linked sets may differ there is one more,
LEAST_SPARE = 16  # but small sets get as many more as they may differ in, up to this number
TASK_SETS = 2048  # sets that one task compares with one another
SENT_KEYS = 1 << 18  # keys in a batch
SENT_MEMBERS = 1 << 18  # members up to this number are sent to all tasks, to pick their texts before a shuffle

_ODD = np.random.default_rng(5).integers(1, 1 << 62, 64, np.uint64) * np.uint64(2) + np.uint64(1)


_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BYTES = np.where(_BLANK, np.uint64(0), np.random.default_rng(7).integers(1, 1 << 62, 256, np.uint64) * np.uint64(2) + np.uint64(1))
_NEAR = 1 << 12  # places in a word whose factors are kept
_PLACES = np.multiply.accumulate(np.full(_NEAR, _ODD[4]))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words, in order.

    A hash adds up the word's bytes, each times a factor for its place in the word, so all words of
    a text are hashed together.
    """
    data = np.frombuffer(text, np.uint8)
    blank = _BLANK[data]
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1])) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.uint64)
    data, starts = data[starts[0]:], starts - starts[0]
    sizes = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    factors = _PLACES[place & (_NEAR - 1)]
    if sizes.max() > _NEAR:
        factors *= _PLACES[-1] ** (place // _NEAR).astype(np.uint64)
    return mix(np.add.reduceat(_BYTES[data] * factors, starts))


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    h = word_hashes(text.lower())
    size = min(size, len(h))
    if not size:
        return h
    total = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        total *= _ODD[0]
        total += h[i:len(h) - size + 1 + i]
    total = mix(total)
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def _classes(percent: int, most: int = 1 << 40) -> np.ndarray:
    """Least sizes of size classes; linked sets are in the same class or neighbouring ones."""
    bounds = [1]
    while bounds[-1] < most:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def part_keys(tokens: np.ndarray, classes: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Keys of a set's parts, for its own size class and the next larger one.

    Each comes with the number of keys that the set has in common with any set linked to it in that
    class. Empty parts are alike by chance and have no key, unless they could be all that
    linked sets have in common.
    """
    sums = np.append(np.uint64(0), np.cumsum(mix(tokens * _ODD[3])))
    own, out = int(np.searchsorted(classes, len(tokens), "right")), []
    for size_class in (own, own + 1):
        # Most shingles in which linked sets below the class's upper bound can differ.
        differ = 2 * (int(classes[size_class]) - 1) * (100 - percent) // (100 + percent)
        common = 1 + max(-(-differ // SPARE), min(differ, LEAST_SPARE))
        parts = differ + common
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)
        cuts = np.concatenate([[0], np.searchsorted(tokens, edges), [len(tokens)]])
        part = np.arange(parts, dtype=np.uint64) * _ODD[1] + np.array([size_class], np.uint64) * _ODD[2]
        keys, filled = mix(sums[cuts[1:]] - sums[cuts[:-1]] + part), np.diff(cuts) > 0
        empty = parts - int(filled.sum())
        out.append((common - empty, keys[filled]) if empty < common else (1, keys))
    return out


def _node(tokens: np.ndarray) -> int:
    """Number of a set of shingles; the last bit is free."""
    return (xxhash.xxh3_64_intdigest(tokens.tobytes()) >> 1 << 1) - (1 << 63)


def _prints(size: int):
    @lean
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ((len(s), _node(s) if len(s) else None) for s in (shingles(t.as_py() or b"", size) for t in batch.column("text")))
            counts, nodes = zip(*sets) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("_key"), batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64())],
                                             names=["_key", "doc_id", "n_shingles", "node"])

    return run


def _keys(size: int, percent: int):
    """Rows of ``unit`` (a set's number, with the size class in the last bit), ``common`` and ``key``."""
    @lean
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, rows, held = _classes(percent), [], 0

        def sent() -> pa.RecordBatch:
            units, common, keys = zip(*rows)
            sizes = [len(k) for k in keys]
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(units, np.int64), sizes)), pa.array(np.repeat(np.array(common, np.int32), sizes)),
                                               pa.array(np.concatenate(keys).view(np.int64))], names=["unit", "common", "key"])

        for batch in batches:
            for text in batch.column("text"):
                tokens = shingles(text.as_py() or b"", size)
                if len(tokens):
                    node = _node(tokens)
                    rows += [(node | side, common, keys) for side, (common, keys) in enumerate(part_keys(tokens, classes, percent))]
                    held += len(rows[-1][2]) + len(rows[-2][2])
                if held > SENT_KEYS:
                    yield sent()
                    rows, held = [], 0
        if rows:
            yield sent()

    return run


def _links(size: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        unpress, found = zstd.ZstdDecompressor(), []
        for _, group in rows.groupby("group"):
            nodes = group["node"].to_numpy()
            sets = [shingles(unpress.decompress(t), size) for t in group["_text"]]
            found += [(nodes[i], nodes[j]) for i, j in TokenGroups(sets).links(percent)]
        return_memory()
        return pd.DataFrame(found, columns=["a", "b"])

    return run


def near_duplicate_components(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, task_sets: int = TASK_SETS) -> DataFrame:
    """``_key``, ``doc_id``, ``n_shingles``, ``component`` and ``component_id`` of every row.

    ``component_id`` is the least id in the row's component, its own included, and
    ``component`` an internal number that is null for rows without shingles.
    """
    texts = docs.select(row_key().alias("_key"), "doc_id", F.col("text").cast("binary").alias("text"))
    prints = stored(texts.mapInArrow(_prints(size), "_key binary, doc_id bigint, n_shingles bigint, node bigint"), "shingle-sets")
    sets = stored(prints.where("node IS NOT NULL").groupBy("node").agg(F.min("_key").alias("_key"), F.min("doc_id").alias("least")), "distinct-sets")
    grouped = connected_components(_candidates(texts.select("text").mapInArrow(_keys(size, percent), "unit bigint, common int, key bigint")))
    grouped = grouped.unionByName(grouped.select(F.col("component").alias("node"), "component").distinct())
    links = _compare(docs, grouped.withColumnRenamed("component", "group").join(sets.select("node", "_key"), "node"), size, percent, task_sets)
    joined = connected_components(links)
    labelled = sets.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(labelled.join(least, "component").select("node", "component", "component_id"), "node", "left")
            .select("_key", "doc_id", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")))


def _candidates(keys: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all sets with enough keys in common, from rows of ``_keys``."""
    def met(keys: DataFrame) -> DataFrame:
        # ``common`` is never 0; reading it lets both sides of the join use one shuffle.
        ends = keys.groupBy("key").agg(F.min("unit").alias("first"), F.max("unit").alias("last"), F.max("common").alias("most"))
        return ends.where("first < last AND most > 0").select("key", "first")

    # The keys are most of the data. Dealt out here, they are shuffled once for both uses.
    keys = keys.repartition("key")
    shared, before = stored(keys.join(met(keys), "key").select("unit", "common", "key").distinct(), "shared-keys"), None
    while (count := shared.count()) != before:
        enough = shared.groupBy("unit", "common").agg(F.count("*").alias("n")).where("n >= common").select("unit")
        shared = shared.join(enough, "unit", "left_semi")
        shared, before = stored(shared.join(met(shared), "key").select("unit", "common", "key"), "shared-keys"), count
    node = lambda c: F.shiftleft(F.shiftright(c, 1), 1)
    return shared.join(met(shared), "key").select(node("unit").alias("a"), node("first").alias("b")).where("a != b").distinct()


def _compare(docs: DataFrame, members: DataFrame, size: int, percent: int, task_sets: int) -> DataFrame:
    """Links among the sets of each group, as ``a`` and ``b``."""
    members = stored(members, "groups")
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / task_sets).alias("blocks"))
    count = members.count()
    bins = 1 + count // task_sets
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    # Small groups share a task; of a large one, every pair of blocks is a task.
    dealt = (members.join(sizes, "group").select("_key", "node", "group", "blocks", block.alias("block"), other)
             .select("_key", "node", "group", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(bins))).otherwise(F.col("group")).alias("bin"),
                     (F.col("blocks") > 1).alias("large")))
    wanted = members.select("_key", "node")
    texts = docs.select(row_key().alias("_key"), "text").join(F.broadcast(wanted) if count <= SENT_MEMBERS else wanted, "_key")
    chosen = texts.select("node", squeezed(F.col("text")).alias("_text")).dropDuplicates(["node"])
    return (dealt.drop("_key").join(chosen, "node").groupBy("large", "bin", "x", "y")
            .applyInPandas(_links(size, percent), "a bigint, b bigint"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: the one with the least id.

    Rows without shingles are all kept.
    """
    found = near_duplicate_components(docs)
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("best")
    keep = found.where("n_shingles > 0").groupBy("component").agg(best).select("best._key").distinct()
    rows = carried(docs)
    ones = rows.join(keep, "_key", "left_semi").dropDuplicates(["_key"])
    empty = rows.join(found.where("n_shingles = 0").select("_key"), "_key", "left_semi")
    return restored(ones.unionByName(empty), docs.columns)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count of three-word shingles and near-duplicate component, at a similarity of 0.9, of every document."""
    return near_duplicate_components(read_table(spark, sf_dir, "documents").select("doc_id", "text"), size=3, percent=90).drop("_key", "component")
