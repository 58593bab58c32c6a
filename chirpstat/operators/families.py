"""Families of hashtags whose spellings differ by case, accents, punctuation or typing slips.

Stems one edit apart meet without comparing pairs: each stem is cut by one letter in every
possible way. Stems that differ in one letter are equal when cut at the same place; a stem that lacks a
letter equals the longer one's cut form. Each group of equal forms then needs its heaviest stem only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpstat.functions.text import fold
from chirpstat.operators import chains
from chirpstat.operators.ranking import global_rank
from chirpstat.session import materialize

LEAST_LENGTH = 6  # characters of a stem that may join another
WHOLE = 0  # place that stands for a form without a letter, wherever it was cut


def stem_of(hashtag: Column | str) -> Column:
    """The hashtag folded and in lower case, from after its first ``#`` to the first character that is no letter, digit or ``_``."""
    return F.regexp_extract(F.lower(fold(hashtag)), r"\A#([\p{L}\p{N}_]*)", 1)


def _forms(stem: Column) -> Column:
    """``form, place, cut`` for the stem itself and for each letter that can be left out.

    Forms travel as digests, so a long hashtag doesn't multiply its text.
    """
    digest = lambda text: F.unhex(F.md5(text))
    letters = F.filter(F.sequence(F.lit(1), F.length(stem)), lambda i: stem.substr(i, F.lit(1)).rlike(r"\p{L}"))
    cut = F.transform(letters, lambda i: F.struct(
        digest(F.concat(stem.substr(F.lit(1), i - 1), stem.substr(i + 1, F.length(stem)))).alias("form"), i.alias("place"), F.lit(True).alias("cut")))
    anywhere = F.transform(F.array_distinct(F.transform(cut, lambda c: c["form"])),
                           lambda form: F.struct(form.alias("form"), F.lit(WHOLE).alias("place"), F.lit(True).alias("cut")))
    itself = F.array(F.struct(digest(stem).alias("form"), F.lit(WHOLE).alias("place"), F.lit(False).alias("cut")))
    return F.concat(cut, anywhere, itself)


def heavier_neighbours(stems: DataFrame) -> DataFrame:
    """``node, next``: each stem's heaviest neighbour, if heavier than itself, both by ``rank`` (1 is the heaviest)."""
    forms = stems.where(F.length("stem") >= LEAST_LENGTH).select("rank", F.inline(_forms(F.col("stem"))))
    same = Window.partitionBy("form", "place")
    other = (F.when(F.col("place") != WHOLE, F.min("rank").over(same))
             .when(F.col("cut"), F.min(F.when(~F.col("cut"), F.col("rank"))).over(same))
             .otherwise(F.min(F.when(F.col("cut"), F.col("rank"))).over(same)))
    return (forms.select(F.col("rank").alias("node"), other.alias("next"))
            .groupBy("node").agg(F.min("next").alias("next")).where("next < node"))


def with_family(counts: DataFrame) -> DataFrame:
    """``hashtag, count, family, family_count`` from ``hashtag, count`` rows, one per hashtag.

    A stem weighs as much as its hashtags occur; of equal weights, the smaller string is heavier. Stems point to
    their heaviest neighbour, and the stem at which the pointers end names the family.
    Hashtags without a stem (``#``, ``#…``) are left out.
    """
    tags = materialize(counts.select("hashtag", "count", stem_of("hashtag").alias("stem")).where("stem != ''"))
    weights = tags.groupBy("stem").agg(F.sum("count").alias("weight"))
    stems = materialize(global_rank(weights, [F.col("weight").desc(), F.col("stem").asc()]))
    ends = chains.ends(heavier_neighbours(stems)).select(F.col("node").alias("rank"), "root")
    rooted = materialize(stems.join(ends, "rank", "left").select("stem", "weight", F.coalesce("root", "rank").alias("root")))
    totals = rooted.groupBy("root").agg(F.sum("weight").cast("bigint").alias("family_count"))
    families = materialize(totals.join(stems.select(F.col("rank").alias("root"), F.col("stem").alias("family")), "root"))
    return tags.join(rooted.join(families, "root").select("stem", "family", "family_count"), "stem").select("hashtag", "count", "family", "family_count")
