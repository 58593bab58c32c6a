"""Mentions of very many names, found by looking up parts of tokens.

Testing each token against each name grows with their product. Here every distinct token is looked
up at each of its characters, first by the few letters that a name begins with. Only where some name
begins so are the pieces taken that are as long as such names, and these meet the names in an
equi-join. The plan is the same for ten names and for millions, and tokens without names drop out early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpstat.functions.text import MENTION_DELETED, fold
from chirpstat.session import materialize

STRIDE = 256  # starting points per row: longer tokens are spread over several rows
BEGINNING = 8  # letters by which the names are first looked up; shorter names are looked up whole


def plain_name(name: Column) -> Column:
    """A name in the form that mention tokens have."""
    return F.lower(fold(name, also_delete=MENTION_DELETED))


def possible_names(tokens: DataFrame, names: DataFrame) -> DataFrame:
    """``token, name`` for the pieces of tokens that begin like a name and are as long as one that begins so."""
    # As many numbers as names have different lengths.
    lengths = sorted(r[0] for r in names.select(F.length("name")).distinct().collect())
    if not lengths:
        return tokens.select("token", F.lit(None).cast("string").alias("name")).where("false")
    token, part, rest = F.col("token"), F.col("_part"), F.col("_rest")
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.length(token) - 1) / STRIDE).cast("int")),
                        lambda i: token.substr(i * STRIDE + 1, F.lit(STRIDE + lengths[-1] - 1)))
    starts = F.sequence(F.lit(1), F.least(F.length(part), F.lit(STRIDE)))
    rests = tokens.select("token", F.explode(parts).alias("_part")).select(
        "token", F.explode(F.array_distinct(F.transform(starts, lambda i: part.substr(i, F.lit(lengths[-1]))))).alias("_rest"))
    looked_up = F.array(*map(F.lit, sorted({min(n, BEGINNING) for n in lengths})))
    begun = rests.select("token", "_rest", F.explode(F.transform(F.filter(looked_up, lambda n: n <= F.length(rest)),
                                                                 lambda n: rest.substr(F.lit(1), n))).alias("_begin"))
    beginnings = names.groupBy(F.col("name").substr(1, BEGINNING).alias("_begin")).agg(F.collect_set(F.length("name")).alias("_lengths"))
    pieces = F.transform(F.filter("_lengths", lambda n: n <= F.length(rest)), lambda n: rest.substr(F.lit(1), n))
    return begun.join(beginnings, "_begin").select("token", F.explode(pieces).alias("name"))


def names_in(tokens: DataFrame, names: DataFrame) -> DataFrame:
    """``token, name`` for every name that a token contains anywhere, once each. Both inputs hold distinct, non-empty texts."""
    return possible_names(tokens, names).join(names, "name").select("token", "name").distinct()


def mentions(posts: DataFrame, names: DataFrame) -> DataFrame:
    """``name, mentions, posts``: tokens that contain the name, and posts with such a token.

    ``posts`` has ``id`` and the array ``tokens``, ``names`` the column ``name`` in plain form.
    """
    used = posts.select("id", F.explode("tokens").alias("token")).where("token != ''")
    # Stored, so that the join can split a token that very many posts use.
    found = materialize(names_in(used.select("token").distinct(), names.where("name != ''").distinct()))
    return (used.join(found, "token").groupBy("id", "name").agg(F.count(F.lit(1)).alias("_tokens"))
            .groupBy("name").agg(F.sum("_tokens").alias("mentions"), F.count(F.lit(1)).alias("posts")))
