"""Feed ingest: validate raw lines, keep valid posts, route rejects.

All operators take and return DataFrames and work on batch and streaming
frames alike. A line is parsed exactly once: the parse sits inside a generator,
which the optimizer does not inline into later filters or projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstat.functions import posts as P

PARSED = "_post"

POST_FIELDS = ("id", "ts", "text", "followers", "hashtags", "retweeted")


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status`` and the parsed post fields to every input line.

    Input columns are kept. Rejected lines keep their row with a reason in
    ``status``; nothing is dropped and a bad line never fails the job.
    """
    keep = [F.col(c) for c in lines.columns]
    parsed = lines.select(*keep, F.inline(F.array(F.struct(P.parse_post(value_col).alias(PARSED)))))
    derived = P.post_columns(PARSED, value_col)
    return parsed.select(*keep, *[c.alias(n) for n, c in derived.items()])


def computed_once(df: DataFrame, keep: list[str], **columns) -> DataFrame:
    """``keep`` plus ``columns``, each evaluated once per row.

    The new columns come out of a generator, which the optimizer never inlines
    into later expressions: several later expressions can read an expensive
    column (a token array, say) without each recomputing it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def valid_posts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Valid lines only, with their parsed fields."""
    return classify_lines(lines, value_col).where(F.col("status") == P.VALID)


def rejected_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that failed validation, with the raw value and the reason."""
    return (classify_lines(lines, value_col)
            .where(F.col("status") != P.VALID)
            .select(*lines.columns, "status"))


def posts_by_arrival(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Posts for arrival-time windows: a missing event time does not reject."""
    return (classify_lines(lines, value_col)
            .where(F.col("status").isin(P.VALID, P.MISSING_TIME)))


def status_summary(classified: DataFrame) -> DataFrame:
    """Lines per status with the first and last line number of each."""
    return (classified.groupBy("status")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("line_no").alias("first_line_no"),
                 F.max("line_no").alias("last_line_no")))


def projected(posts: DataFrame) -> DataFrame:
    """Analysis columns of a post: followers, text, hashtag texts and a flag."""
    return posts.select("line_no", "followers", "text", "hashtags",
                        F.coalesce(F.size("hashtags") > 0, F.lit(False)).alias("has_hashtag"))
