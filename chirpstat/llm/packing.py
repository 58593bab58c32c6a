"""Pack tokenised documents into training sequences of equal length.

Concatenate and cut: the documents' ids, each followed by an end-of-text id, form
one long stream that is cut every ``SEQUENCE`` ids, so only the last sequence needs
padding. Two passes place each document in the stream without ordering the corpus
in one place. The first tokenises and notes every document's offset within its
partition; prefix sums over the partitions' totals, one row per partition, give the
global offsets; the second pass cuts. A document that crosses a boundary yields one
record per sequence, and the records put it together again.

A null text is empty and takes one id. Repeated rows are packed as often as they occur.
Other columns are ignored.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpstat.llm.chunks import PATTERN, ChunkCodes
from chirpstat.llm.common import lean, stored
from chirpstat.sources.tables import read_table

SEQUENCE = 2048
END_OF_TEXT = 1
TOKENIZER = "byte_bpe_50k.json"

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as packed unsigned 32-bit numbers.

    Where the tokenizer is plain byte-level BPE whose ids follow the order of its
    merges, chunks are encoded by a faster implementation of the same rules.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    setup = json.loads(tokenizer.to_str())
    split, model = setup["pre_tokenizer"] or {}, setup["model"]
    if (setup["normalizer"] is None and model["type"] == "BPE" and split.get("type") == "ByteLevel"
            and split.get("use_regex") and not split.get("add_prefix_space")):
        letters = {c: byte for byte, c in _byte_letters(pre_tokenizers.ByteLevel.alphabet()).items()}
        special = {t["content"] for t in setup["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if merged == sorted(merged):
            plain = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
            return ChunkCodes(lambda text: array("I", plain.encode_ordinary(text)).tobytes()).of_text
    tokenizer.encode_special_tokens = True
    return lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _byte_letters(alphabet: list[str]) -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Visible characters stand for themselves, the other bytes for those from U+0100 on.
    """
    others = iter(sorted(c for c in alphabet if ord(c) > 255))
    return {byte: chr(byte) if chr(byte) in alphabet else next(others) for byte in range(256)}


def _tokenise(path: str) -> Callable:
    @lean
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, at = encoder(path), TaskContext.get().partitionId(), 0
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            ids = [encode(text.as_py() or "") + end for text in batch.column("text")]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            ends = at + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), part)), pa.array(ends - sizes), pa.array(sizes), pa.array(ids, pa.binary())],
                names=["doc_id", "part", "at", "size", "ids"])
            at = int(ends[-1]) if len(ids) else at

    return run


def _cut(length: int) -> Callable:
    @lean
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, at, size, ids in zip(*(batch.column(c) for c in ("doc_id", "at", "size", "ids"))):
                doc_id, at, size, ids = doc_id.as_py(), at.as_py(), size.as_py(), memoryview(ids.as_buffer())
                cuts = [0, *range(length - at % length, size, length), size]
                rows += [(doc_id, a, b - a, zlib.crc32(ids[4 * a:4 * b]), size, (at + a) // length, (at + a) % length)
                         for a, b in zip(cuts, cuts[1:])]
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=[c.split()[0] for c in PIECES.split(", ")])

    return run


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document: where its ids start, and where they are packed."""
    tokens = stored(docs.select("doc_id", "text").mapInArrow(
        _tokenise(tokenizer), "doc_id bigint, part bigint, at bigint, size bigint, ids binary"), "token-ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tokens.groupBy("part").agg(F.sum("size").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    # One row per partition of the scan: small enough for every task, whatever the texts hold.
    placed = tokens.join(F.broadcast(offsets), "part").select("doc_id", (F.col("base") + F.col("at")).alias("at"), "size", "ids")
    return placed.mapInArrow(_cut(length), PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
