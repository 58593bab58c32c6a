"""Readers for the stored tables the jobs consume.

Tables are Parquet, one folder or file per table under a base path. Readers
select only the columns a job uses, so scans read no other column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED_COLUMNS = ("line_no", "arrived_at", "value")
SPREAD_SCANS = "chirpstat.spreadScans"


def table_path(base: str, name: str) -> str:
    """Location of a named table under a base folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored table by name."""
    return spark.read.parquet(table_path(base, name))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Stored files and folders that match a path or glob, on the path's own file system.

    A path without a scheme belongs to the cluster's default file system, as it
    does for Spark's readers and writers.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan round-robin to every core, if the session asks for it.

    Parsing JSON is the costly step of every job, and a small table stored as a
    single row group is parsed by one task. Set ``chirpstat.spreadScans`` to
    ``true`` for such inputs. It is off by default, as it shuffles the raw table.
    """
    spark = df.sparkSession
    if df.isStreaming or spark.conf.get(SPREAD_SCANS, "false") != "true":
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def read_feed(spark: SparkSession, base: str) -> DataFrame:
    """Raw feed lines: ``line_no``, ``arrived_at`` and the line ``value``."""
    return spread(read_table(spark, base, "feed_lines").select(*FEED_COLUMNS))


def read_archive(spark: SparkSession, base: str) -> DataFrame:
    """Stored post documents, one nested document per row."""
    return spread(read_table(spark, base, "tweets"))


def read_prior_totals(spark: SparkSession, base: str) -> DataFrame:
    """Hashtag totals carried over from an earlier session."""
    return read_table(spark, base, "prior_hashtag_totals").select("hashtag", "count", "last_window_start")
