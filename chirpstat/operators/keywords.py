"""Keyword selection of posts: the subscription filter and the exact flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpstat.functions.text import exact_keyword_flag, matches_any_keyword, normalize_keywords


def tracked(posts: DataFrame, keywords: Sequence[str], text_col: str = "text"):
    """Column: the subscription rule, with the keywords normalised once up front."""
    return matches_any_keyword(text_col, keywords, normalize_keywords(posts.sparkSession, keywords))


def track(posts: DataFrame, keywords: Sequence[str], text_col: str = "text") -> DataFrame:
    """Posts with a whole word equal to a keyword, ignoring case and accents."""
    return posts.where(tracked(posts, keywords, text_col))


def flag(posts: DataFrame, keywords: Sequence[str], text_col: str = "text") -> DataFrame:
    """Adds ``has_keyword``: a space-separated piece equals a keyword exactly."""
    return posts.withColumn("has_keyword", exact_keyword_flag(text_col, keywords))


def audit(posts: DataFrame, keywords: Sequence[str], text_col: str = "text") -> DataFrame:
    """Posts per combination of the subscription rule and the exact flag."""
    return (posts.select(tracked(posts, keywords, text_col).alias("tracked"),
                         exact_keyword_flag(text_col, keywords).alias("flagged"))
            .groupBy("tracked", "flagged").agg(F.count(F.lit(1)).alias("posts")))
