"""Entity mention counting, gap-free grids, running totals and reports.

A mention is a normalised token (see ``functions.text.mention_tokens``) that
contains one of an entity's aliases; it counts once per entity however many
aliases it contains. Tokens are never exploded: each post gets one count column
per entity, and one aggregation per window sums them, so the shuffle carries one
row per window and task whatever the data volume or skew. Batch jobs and streams
count alike. The plan has a column per entity, so its size follows the dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpstat.functions.text import count_matching, mention_tokens, token_matches
from chirpstat.functions.windows import epoch_seconds, window_of, window_start
from chirpstat.session import materialize
from chirpstat.sources.settings import Entity

COUNT_SCHEMA = "window_start TIMESTAMP, entity STRING, mentions BIGINT, other_tokens BIGINT"


def _entity_rows(entities: Sequence[Entity], value_cols: Sequence[str], value_name: str):
    """Array of (entity, value) structs to unpivot per-entity columns into rows."""
    return F.array(*[F.struct(F.lit(e.entity).alias("entity"), F.col(c).cast("bigint").alias(value_name))
                     for e, c in zip(entities, value_cols)])


def per_post_counts(tokens_col: str, entities: Sequence[Entity]) -> list:
    """Columns: the post's token count and its mention count for each entity."""
    toks = F.col(tokens_col)
    return [F.size(toks).alias("_tokens")] + [
        count_matching(toks, e.aliases).alias(f"_m{i}") for i, e in enumerate(entities)]


def post_counts(posts: DataFrame, entities: Sequence[Entity], text_col: str = "text",
                keep: Sequence[str] = ("ts",)) -> DataFrame:
    """Per post: the ``keep`` columns, its token count ``_tokens`` and ``_m{i}`` per entity."""
    base = posts.select(*keep, mention_tokens(text_col).alias("_toks"))
    return base.select(*keep, *per_post_counts("_toks", entities))


def sum_counts(per_post: DataFrame, entities: Sequence[Entity], window_seconds: int | None,
               time_col: str = "ts") -> DataFrame:
    """Sums of ``post_counts`` per window (or overall): ``[window_start,] _tokens, _m0 …``."""
    sums = [F.sum("_tokens").alias("_tokens")] + [F.sum(f"_m{i}").alias(f"_m{i}") for i in range(len(entities))]
    if window_seconds is None:
        return per_post.groupBy().agg(*sums)
    keyed = per_post.select(window_of(time_col, window_seconds).alias("window"), "_tokens",
                            *[f"_m{i}" for i in range(len(entities))])
    summed = keyed.groupBy("window").agg(*sums)
    return summed.select(F.col("window.start").alias("window_start"), *[c for c in summed.columns if c != "window"])


def window_sums(posts: DataFrame, entities: Sequence[Entity], window_seconds: int | None,
                text_col: str = "text", time_col: str = "ts") -> DataFrame:
    """One row per window (or one row overall): token total and one mention sum per entity.

    Columns ``_tokens, _m0 … _m{n-1}``, plus ``window_start`` when windowed.
    This is the aggregation a stream keeps as state; ``unpivot_sums`` turns it
    into one row per entity.
    """
    keep = [time_col] if window_seconds is not None else []
    return sum_counts(post_counts(posts, entities, text_col, keep), entities, window_seconds, time_col)


def unpivot_sums(sums: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Rows ``[window_start,] entity, mentions, other_tokens`` from ``window_sums``."""
    keys = ["window_start"] if "window_start" in sums.columns else []
    rows = sums.select(*keys, F.coalesce(F.col("_tokens"), F.lit(0)).alias("_tokens"),
                       F.inline(_entity_rows(entities, [f"_m{i}" for i in range(len(entities))], "mentions")))
    return rows.select(*keys, "entity", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
                       (F.col("_tokens") - F.coalesce("mentions", F.lit(0))).cast("bigint").alias("other_tokens"))


def count_per_window(posts: DataFrame, entities: Sequence[Entity], window_seconds: int,
                     text_col: str = "text", time_col: str = "ts") -> DataFrame:
    """``window_start, entity, mentions, other_tokens`` per window with posts and entity.

    ``mentions + other_tokens`` is the number of tokens in the window, empty
    tokens included.
    """
    if not entities:
        return posts.sparkSession.createDataFrame([], COUNT_SCHEMA)
    return unpivot_sums(window_sums(posts, entities, window_seconds, text_col, time_col), entities)


def reach_per_window(posts: DataFrame, entities: Sequence[Entity], window_seconds: int,
                     text_col: str = "text", time_col: str = "ts",
                     followers_col: str = "followers") -> DataFrame:
    """``window_start, entity, posts, followers``: posts mentioning each entity and their authors' followers.

    A post counts once per entity it mentions at least once; an unknown
    follower count adds nothing. One column pair per entity and one
    aggregation per window, as for token counts.
    """
    if not entities:
        return posts.sparkSession.createDataFrame(
            [], "window_start TIMESTAMP, entity STRING, posts BIGINT, followers BIGINT")
    base = posts.select(window_of(time_col, window_seconds).alias("window"),
                        F.coalesce(F.col(followers_col), F.lit(0)).alias("_f"),
                        mention_tokens(text_col).alias("_toks"))
    hit = [F.exists(F.col("_toks"), _matcher(e.aliases)) for e in entities]
    per_post = base.select("window", *[F.when(h, 1).otherwise(0).alias(f"_p{i}") for i, h in enumerate(hit)],
                           *[F.when(h, F.col("_f")).otherwise(0).alias(f"_f{i}") for i, h in enumerate(hit)])
    n = len(entities)
    sums = per_post.groupBy("window").agg(*[F.sum(f"_p{i}").alias(f"_p{i}") for i in range(n)],
                                          *[F.sum(f"_f{i}").alias(f"_f{i}") for i in range(n)])
    rows = sums.select(F.col("window.start").alias("window_start"), F.inline(F.array(*[
        F.struct(F.lit(e.entity).alias("entity"), F.col(f"_p{i}").cast("bigint").alias("posts"),
                 F.col(f"_f{i}").cast("bigint").alias("followers")) for i, e in enumerate(entities)])))
    return rows


def _matcher(aliases):
    return lambda t: token_matches(t, aliases)


def total_per_entity(posts: DataFrame, entities: Sequence[Entity], text_col: str = "text") -> DataFrame:
    """Un-windowed ``entity, mentions``, every entity present (0 if never mentioned)."""
    if not entities:
        return posts.sparkSession.createDataFrame([], "entity STRING, mentions BIGINT")
    return unpivot_sums(window_sums(posts, entities, None, text_col), entities).select("entity", "mentions")


def buckets(counts: DataFrame) -> DataFrame:
    """Matched and unmatched token counts as two rows; zero counts omitted."""
    rows = counts.select("window_start", "entity", F.inline(F.array(
        F.struct(F.lit(True).alias("matched"), F.col("mentions").alias("count")),
        F.struct(F.lit(False).alias("matched"), F.col("other_tokens").alias("count")))))
    return rows.where(F.col("count") > 0)


def share(counts: DataFrame) -> DataFrame:
    """Each entity's share of its window's tokens (0.0 for a window without tokens)."""
    tokens = F.col("mentions") + F.col("other_tokens")
    value = F.when(tokens > 0, F.col("mentions").cast("double") / tokens.cast("double")).otherwise(F.lit(0.0))
    return counts.select("window_start", "entity", "mentions", value.alias("share"))


def latest_window(counts: DataFrame) -> DataFrame:
    """The rows of the window with the greatest start."""
    return counts.where(F.col("window_start") == counts.agg(F.max("window_start")).scalar())


def grid(counts: DataFrame, entities: Sequence[Entity], window_seconds: int,
         first_n: int | None = None, through_n: bool = False) -> DataFrame:
    """Gap-free ``window_start, window_no, entity, mentions`` from per-window counts.

    Windows run from the earliest window in ``counts`` to the latest (or, with
    ``through_n``, to window ``first_n`` even past the data), every window in
    between included, crossed with every entity of the dictionary, zero where
    nothing was counted. ``first_n`` keeps windows 1..n only. The grid is built
    from a one-row aggregate and the dictionary literal, then added to the
    counts with a union and one aggregation; no join is needed. Spans of about
    a day are dealt to all cores before their windows are made, as one post with
    a date far off makes millions of them.
    """
    spark = counts.sparkSession
    if not entities:
        return spark.createDataFrame([], "window_start TIMESTAMP, window_no INT, entity STRING, mentions BIGINT")
    step = int(window_seconds)
    span = max(86400 // step, 1) * step
    names = F.array(*[F.lit(e.entity) for e in entities])
    secs = epoch_seconds("window_start")
    bounds = counts.agg(F.min(secs).alias("_lo"), F.max(secs).alias("_hi"))
    lo = counts.agg(F.min(secs)).scalar()
    hi = F.col("_hi")
    if first_n is not None:
        last_kept = F.col("_lo") + F.lit((first_n - 1) * step)
        hi = last_kept if through_n else F.least(hi, last_kept)
    spans = (bounds.where(F.col("_lo").isNotNull()).select("_lo", hi.alias("_hi"))
             .select("_hi", F.explode(F.sequence("_lo", "_hi", F.lit(span))).alias("_from"))
             .repartition(spark.sparkContext.defaultParallelism))
    last = F.least(F.col("_hi"), F.col("_from") + F.lit(span - step))
    zeros = (spans.select(F.explode(F.sequence("_from", last, F.lit(step))).alias("_s"))
             .select("_s", F.explode(names).alias("entity"), F.lit(0).cast("bigint").alias("mentions")))
    kept = counts.select(secs.alias("_s"), "entity", "mentions")
    if first_n is not None:
        kept = kept.where(F.col("_s") < lo + F.lit(first_n * step))
    summed = (zeros.unionByName(kept)
              .groupBy("_s", "entity")
              .agg(F.sum("mentions").cast("bigint").alias("mentions")))
    return summed.select(F.timestamp_seconds("_s").alias("window_start"),
                         ((F.col("_s") - lo) / step + 1).cast("int").alias("window_no"),
                         "entity", "mentions")


def evolution(grid_df: DataFrame) -> DataFrame:
    """``entity, window_no, window_start, mentions, cumulative`` over a gap-free grid.

    Each entity's partition holds one row per reported window, so the running
    sum stays small whatever the data volume.
    """
    w = (Window.partitionBy("entity").orderBy("window_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return grid_df.select("entity", "window_no", "window_start", "mentions",
                          F.sum("mentions").over(w).cast("bigint").alias("cumulative"))


def matrix(evolution_df: DataFrame, n: int) -> DataFrame:
    """One row per entity with ``total_1 … total_n`` (NULL for missing windows)."""
    wide = (evolution_df.groupBy("entity")
            .pivot("window_no", list(range(1, n + 1)))
            .agg(F.first("cumulative")))
    return wide.select("entity", *[F.col(str(i)).cast("bigint").alias(f"total_{i}") for i in range(1, n + 1)])


def token_matches_long(posts: DataFrame, entities: Sequence[Entity], text_col: str = "text",
                       key_col: str = "line_no") -> DataFrame:
    """``key, position, entity, kind, token`` for every token matching an entity."""
    spark = posts.sparkSession
    if not entities:
        return spark.createDataFrame([], f"{key_col} BIGINT, position INT, entity STRING, kind STRING, token STRING")
    toks = posts.select(key_col, F.posexplode(mention_tokens(text_col)).alias("_pos", "token"))
    any_alias = sorted({a for e in entities for a in e.aliases})
    hits = toks.where(token_matches(F.col("token"), any_alias))
    matched = F.array_compact(F.array(*[
        F.when(token_matches(F.col("token"), e.aliases),
               F.struct(F.lit(e.entity).alias("entity"), F.lit(e.kind).alias("kind")))
        for e in entities]))
    return hits.select(key_col, (F.col("_pos") + 1).cast("int").alias("position"),
                       F.inline(matched), "token")


def mentioned_entities(tokens_col: str, entities: Sequence[Entity]):
    """Array of the names of the entities whose aliases occur in a token array column."""
    toks = F.col(tokens_col)

    def mentions_of(aliases):
        return F.exists(toks, lambda t: token_matches(t, aliases))

    return F.array_compact(F.array(*[F.when(mentions_of(e.aliases), F.lit(e.entity)) for e in entities]))
