"""A stored table that is updated in parts and switches versions at once.

Rows live in parts by the upper bits of their ``id``. Ids follow time, so new posts
fall into few parts. An update writes the changed parts to a folder of its own and, last, a
list of the folder that holds each part. The newest complete list is the table: an
update that breaks off leaves the version before it readable, and readers never see
half of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstat.session import materialize
from chirpstat.sources.tables import matching_paths

PART_BITS = 48  # upper bits of a time-ordered id that change about once in 18 hours
LISTS = "_parts"


def newest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete version, or None for a table not written yet."""
    done = matching_paths(spark, f"{root}/{LISTS}/version=*/_SUCCESS")
    return max((int(path.split("/version=")[1].split("/")[0]) for path in done), default=None)


def _parts(spark: SparkSession, root: str, version: int) -> dict[int, int]:
    """The version that wrote each part; a list as long as the table has parts."""
    return {r.part: r.written for r in spark.read.schema("part BIGINT, written BIGINT").parquet(f"{root}/{LISTS}/version={version}").collect()}


def _read(spark: SparkSession, root: str, parts: dict[int, int], schema) -> DataFrame:
    paths = [f"{root}/data/version={written}/part={part}" for part, written in parts.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_versioned(spark: SparkSession, root: str, schema, version: int | None = None) -> DataFrame:
    """The table as of a version (default: the newest)."""
    version = newest_version(spark, root) if version is None else version
    return _read(spark, root, {} if version is None else _parts(spark, root, version), schema)


def merge_rows(rows: DataFrame, root: str) -> list[int]:
    """Put ``rows``, one per ``id``, in place of the stored rows with their ids; returns the parts rewritten.

    Rows that are stored already just so change nothing, and without any other row there is
    no new version.
    """
    spark, part = rows.sparkSession, F.shiftright("id", PART_BITS).alias("part")
    version = newest_version(spark, root)
    parts = {} if version is None else _parts(spark, root, version)
    rows = materialize(rows)
    met = {r.part for r in rows.select(part).distinct().collect()}
    stored = _read(spark, root, {p: w for p, w in parts.items() if p in met}, rows.schema)
    changed = sorted(r.part for r in rows.exceptAll(stored).select(part).distinct().collect())
    if not changed:
        return []
    version = 0 if version is None else version + 1
    stale = _read(spark, root, {p: w for p, w in parts.items() if p in changed}, rows.schema)
    (stale.join(rows.select("id"), "id", "left_anti").select(*rows.columns).unionByName(rows.where(part.isin(changed)))
     .withColumn("part", part).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{root}/data/version={version}"))
    (spark.createDataFrame(list({**parts, **dict.fromkeys(changed, version)}.items()), "part BIGINT, written BIGINT")
     .coalesce(1).write.mode("overwrite").parquet(f"{root}/{LISTS}/version={version}"))
    return changed
