"""Ranking operators that keep every group spread over the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpstat.session import materialize

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int | None,
                name: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3... inside each group of ``by``; keep ranks <= ``k``.

    With a limit, Spark plans a partial group limit before the shuffle, so each
    task sends at most ``k`` rows per group however large the group is.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where(F.col(name) <= k) if k is not None else ranked


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3... in the given total order, without one big task.

    Rows are range-partitioned and sorted on the order, numbered inside each
    partition, and shifted by the row count of all earlier partitions. The
    numbered rows are checkpointed once (runs a job), so the counts per
    partition and the rows they shift come from the same computation.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    ids = materialize(ranged.withColumn("_mid", mid)
                      .withColumn("_part", F.shiftright("_mid", _PART_BITS))
                      .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _PART_BITS)))
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = ids.join(F.broadcast(offsets), "_part")
    return (out.withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("int"))
            .drop("_mid", "_part", "_pos", "_off"))
