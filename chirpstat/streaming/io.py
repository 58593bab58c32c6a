"""Streaming sources and idempotent sinks.

Sinks written from ``foreachBatch`` key every write by the micro-batch id and
overwrite that batch's folder, so a batch replayed after a failure replaces its
own earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpstat.sources.tables import matching_paths

FEED_SCHEMA = "line_no BIGINT, arrived_at TIMESTAMP, value STRING"

DEFAULT_TRIGGER = "1 second"


def stream_location(spark: SparkSession, path: str) -> str:
    """A location the file stream source accepts for a table folder or a single file.

    The source lists folders; a table stored as one file is read through a glob
    that matches only that file.
    """
    if matching_paths(spark, path) and not matching_paths(spark, f"{path}/*"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines (``line_no, arrived_at, value``) arriving as Parquet files."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_location(spark, path))


def text_feed_stream(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Raw JSON lines arriving as text files; arrival time is the processing time.

    Lines are split on ``line_sep`` only, so a trailing carriage return stays
    part of its line.
    """
    return line_stream(spark, "text", folder, lineSep=line_sep)


def line_stream(spark: SparkSession, source_format: str = "text", path: str | None = None,
                **options: str) -> DataFrame:
    """Feed lines from any source of lines, with the processing time as arrival time.

    Such sources do not number their lines, so ``line_no`` is null.

    ``source_format`` and ``options`` pick the source: a folder of text files by
    default, or for example ``socket`` with ``host`` and ``port`` (one
    connection, no replay after a restart, so not fault tolerant).
    """
    reader = spark.readStream.format(source_format).options(**options)
    lines = reader.load(path) if path is not None else reader.load()
    return lines.select(F.lit(None).cast("bigint").alias("line_no"),
                        F.current_timestamp().alias("arrived_at"), "value")


def trigger_kwargs(bounded: bool, interval: str = DEFAULT_TRIGGER) -> dict:
    """A bounded run processes what is available and stops; otherwise micro-batches every interval."""
    return {"availableNow": True} if bounded else {"processingTime": interval}


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", **options) -> None:
    """Write one micro-batch's rows to its own folder, replacing a previous attempt."""
    df.write.mode("overwrite").options(**options).format(fmt).save(batch_path(root, batch_id))


SNAPSHOTS = "_compacted"
DEFAULT_COMPACT_EVERY = 100


def keyed_upsert(root: str, keys: Sequence[str] | None = None, values: Sequence[str] | None = None,
                 compact_every: int = DEFAULT_COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing each batch's updated rows under its batch id.

    The stored table is a log of keyed versions; ``read_keyed`` takes the
    newest version of every key, so rows emitted in update mode are upserted
    and a replayed batch changes nothing. With ``keys`` and ``values`` given,
    every ``compact_every`` batches the current state is also written as a
    snapshot, and readers start from the newest snapshot instead of the whole log.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)
        if keys and values and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_keyed(batch.sparkSession, root, keys, values, batch_id)
    return upsert


def compact_keyed(spark: SparkSession, root: str, keys: Sequence[str], values: Sequence[str], upto: int) -> None:
    """Write the state as of batch ``upto`` as a snapshot (idempotent per ``upto``)."""
    state = read_keyed(spark, root, keys, values, upto=upto)
    state.write.mode("overwrite").parquet(f"{root}/{SNAPSHOTS}/upto={upto}")


def _latest_snapshot(spark: SparkSession, root: str, upto: int | None) -> int | None:
    """Newest snapshot before ``upto`` that was written to its end."""
    done = matching_paths(spark, f"{root}/{SNAPSHOTS}/upto=*/_SUCCESS")
    batches = [int(path.split("/upto=")[1].split("/")[0]) for path in done]
    return max((b for b in batches if upto is None or b < upto), default=None)


def read_keyed(spark: SparkSession, root: str, keys: Sequence[str], values: Sequence[str],
               schema: str | None = None, upto: int | None = None) -> DataFrame:
    """Newest value of every key in a keyed-upsert table (as of batch ``upto``, if given)."""
    if not matching_paths(spark, f"{root}/batch_id=*"):
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(root)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    snap = _latest_snapshot(spark, root, upto)
    if snap is not None:
        log = log.where(F.col("batch_id") > snap).select(*keys, *values, "batch_id").unionByName(
            spark.read.parquet(f"{root}/{SNAPSHOTS}/upto={snap}").select(
                *keys, *values, F.lit(snap).cast("int").alias("batch_id")))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a bounded query to finish and surface its failure, if any."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish in {timeout_seconds} s")
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
