"""Helpers shared by the corpus operators: stored intermediates and row keys."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpstat.session import fresh_dir

# Horizontal and vertical white space that separates words: space, tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

BATCH_ROWS = 1000  # rows that a Python task works on at a time


def return_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks, and several wait beside the ones at work. What their
    allocators keep for later would add up to more than the tasks need.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def lean(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that gets its rows in small batches and leaves no memory taken."""
    def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                yield batch.slice(at, BATCH_ROWS)

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(small(batches))
        return_memory()

    return run


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later readers scan the files instead of repeating the work, and a lost
    executor costs only the tasks it was running.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 16-byte key per distinct pair of id and text.

    Ids may repeat or be null. Rows alike in both are one document to the
    operators and receive the same result.
    """
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.lit("\x1f"),
                                  F.coalesce(F.col(text), F.lit("")))))


def carried(docs: DataFrame) -> DataFrame:
    """``_key`` and the whole row as ``_row``, so that no column of the input can clash."""
    return docs.select(row_key().alias("_key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))


def restored(rows: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The rows that :func:`carried` packed, with another ``text`` if one is given."""
    return rows.select(*((text if text is not None and c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in columns))
