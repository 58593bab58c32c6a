"""Approximate hashtag statistics with bounded memory.

* distinct hashtags per window: HyperLogLog sketches (``hll_sketch_agg``);
* heavy hitters of a whole feed: mergeable frequent-items sketches
  (``approx_top_k``; Agarwal et al., "Mergeable Summaries", PODS 2012);
* per-window counts: a count-min sketch per window (Cormode and Muthukrishnan,
  2005) built and probed with joins on hashed cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def distinct_per_window(occurrences: DataFrame, lg_size: int = 14) -> DataFrame:
    """``window_start, distinct_hashtags`` estimated with HyperLogLog sketches.

    The sketches list few items exactly, so small windows are right to the item;
    with 2**14 registers the standard error of large ones is below 1%.
    """
    return (occurrences.groupBy("window_start")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("hashtag", F.lit(lg_size))).alias("distinct_hashtags")))


def heavy_hitters(occurrences: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """``hashtag, count`` for every hashtag above ``support`` of all occurrences.

    Spark's ``approx_top_k`` keeps a frequent-items sketch of bounded size in
    every task and merges them (DataSketches; a sketch tracking ``m`` items
    errs by at most 3.5 / m of the total, so ``m`` is chosen for ``error``).
    Reported hashtags have an estimate above the midpoint of ``support`` and
    ``error``: every one truly above ``support`` is reported and none below
    half of it, each count within ``error`` of the total.
    """
    tracked = max(64, 1 << math.ceil(math.log2(3.5 / error)))
    threshold = (support + error) / 2.0
    k = int(math.ceil(1.0 / threshold))
    summary = occurrences.agg(F.count(F.lit(1)).alias("total"),
                              F.expr(f"approx_top_k(hashtag, {k}, {tracked})").alias("top"))
    items = summary.select("total", F.explode("top").alias("t")).select(
        F.col("t.item").alias("hashtag"), F.col("t.count").cast("bigint").alias("count"), "total")
    return items.where(F.col("count") > F.col("total") * F.lit(threshold)).select("hashtag", "count")


def count_min_per_window(occurrences: DataFrame, epsilon: float = 0.001, delta: float = 0.001) -> DataFrame:
    """``window_start, hashtag, count`` estimated from a count-min sketch per window.

    Each window's sketch has ``depth x width`` cells whatever its volume; an
    estimate is never below the true count and exceeds it by more than
    ``epsilon`` times the window's occurrences with probability under ``delta``.
    """
    width = int(math.ceil(math.e / epsilon))
    depth = int(math.ceil(math.log(1.0 / delta)))
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")

    def cell(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_cell", F.pmod(F.xxhash64("_row", "hashtag"), F.lit(width)))

    sketch = (cell(occurrences.select("window_start", "hashtag", rows))
              .groupBy("window_start", "_row", "_cell").agg(F.count(F.lit(1)).alias("_n")))
    keys = occurrences.select("window_start", "hashtag").distinct()
    probes = cell(keys.select("window_start", "hashtag", rows))
    return (probes.join(sketch, ["window_start", "_row", "_cell"])
            .groupBy("window_start", "hashtag").agg(F.min("_n").cast("bigint").alias("count")))
