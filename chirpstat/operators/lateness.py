"""Which lines an event-time watermark would drop, given arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpstat.functions.windows import window_start
from chirpstat.session import materialize

# Ordering buckets hold at most this many arrival numbers, and at least
# MIN_BUCKET_LINES; arrival numbers are unique, so a bucket never holds more rows
# than its range, whatever the skew of other columns.
DEFAULT_BUCKET_LINES = 1 << 20
MIN_BUCKET_LINES = 1 << 12
BUCKETS_PER_CORE = 4


def watermark_lag(posts: DataFrame, order_col: str = "line_no", time_col: str = "ts",
                  bucket_lines: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with ``seen``: the greatest event time among lines with a smaller arrival number.

    The running maximum is a distributed prefix scan: lines are cut into fixed
    ranges of arrival numbers, each range computes its own running maximum, and
    the maxima of all earlier ranges (one row per range) are added on top. The
    narrow projection is checkpointed once (runs a job), so the input is parsed
    a single time. Without ``bucket_lines`` the range of arrival numbers is cut
    into a few buckets per core, each between ``MIN_BUCKET_LINES`` and
    ``DEFAULT_BUCKET_LINES`` numbers wide.
    """
    narrow = materialize(posts.select(order_col, time_col, *keep))
    if bucket_lines is None:
        lo, hi = narrow.agg(F.min(order_col), F.max(order_col)).first()
        cores = posts.sparkSession.sparkContext.defaultParallelism
        span = 0 if lo is None else hi - lo + 1
        bucket_lines = min(DEFAULT_BUCKET_LINES, max(MIN_BUCKET_LINES, -(-span // (BUCKETS_PER_CORE * cores))))
    bucket = F.floor(F.col(order_col) / F.lit(bucket_lines))
    within = Window.partitionBy("_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    x = narrow.withColumn("_b", bucket).withColumn("_local", F.max(time_col).over(within))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = (x.groupBy("_b").agg(F.max(time_col).alias("_bmax"))
             .select("_b", F.max("_bmax").over(earlier).alias("_prior")))
    return (x.join(prior, "_b")
            .select(order_col, time_col, *keep, F.greatest("_local", "_prior").alias("seen")))


def is_late(delay_seconds: int, time_col: str = "ts") -> Column:
    """Whether a line from ``watermark_lag`` falls behind the watermark (never null)."""
    behind = F.col(time_col) < F.col("seen") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return F.coalesce(behind, F.lit(False))


def late_lines(posts: DataFrame, delay_seconds: int, order_col: str = "line_no", time_col: str = "ts",
               bucket_lines: int | None = None) -> DataFrame:
    """``line_no, ts, lag_seconds`` of every line later than the watermark.

    A line is late when its event time is earlier than the greatest event time
    among lines with a smaller arrival number, minus the delay.
    """
    seen = watermark_lag(posts, order_col, time_col, bucket_lines)
    lag = (F.unix_micros("seen") - F.unix_micros(time_col)).cast("double") / F.lit(1_000_000.0)
    return seen.where(is_late(delay_seconds, time_col)).select(order_col, time_col, lag.alias("lag_seconds"))


def late_rate(posts: DataFrame, delay_seconds: int, window_seconds: int, arrival_col: str = "arrived_at",
              order_col: str = "line_no", time_col: str = "ts",
              bucket_lines: int | None = None) -> DataFrame:
    """``window_start, lines, late_lines, late_share`` per window of arrival time."""
    seen = watermark_lag(posts, order_col, time_col, bucket_lines, keep=(arrival_col,))
    flagged = seen.select(window_start(arrival_col, window_seconds).alias("window_start"),
                          is_late(delay_seconds, time_col).cast("int").alias("_late"))
    counted = flagged.groupBy("window_start").agg(F.count(F.lit(1)).alias("lines"),
                                                  F.sum("_late").cast("bigint").alias("late_lines"))
    return counted.withColumn("late_share", F.col("late_lines").cast("double") / F.col("lines").cast("double"))
