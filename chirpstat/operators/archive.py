"""Archive documents: clean one row per post, and feed lines for replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpstat.functions.posts import event_time
from chirpstat.functions.text import hashtags_of
from chirpstat.operators.ranking import global_rank


def _fields() -> dict[str, Column]:
    """Columns a clean archive post can carry, as expressions over a stored document."""
    tags = F.transform(F.col("entities.hashtags"), lambda h: h["text"])
    return {
        "ts": event_time(F.col("timestamp_ms"), F.col("created_at")),
        "text": F.col("text"),
        "followers": F.col("user.followers_count"),
        "hashtags": F.when(F.size(tags) > 0, tags),
        "full_text": F.col("extended_tweet.full_text"),
        "author": F.col("user.id"),
        "screen_name": F.col("user.screen_name"),
        "mentioned": F.transform(F.col("entities.user_mentions"), lambda m: m["id"]),
        "mentioned_names": F.transform(F.col("entities.user_mentions"), lambda m: m["screen_name"]),
        "replied_to": F.col("in_reply_to_user_id"),
        "answers": F.col("in_reply_to_status_id"),
    }


def posts(documents: DataFrame, columns: Sequence[str] = ("ts", "text", "followers", "hashtags")) -> DataFrame:
    """One row per post ``id`` with the requested columns.

    Documents need a non-null ``text`` and an event time; among those, copies
    sharing an ``id`` resolve to the one with the greatest ``_id``. The pick is
    a ``max_by`` aggregation, combined inside each task before the shuffle, and
    only the requested columns travel through it.
    """
    cols = [c for c in columns if c != "ts"]
    out = posts_with(documents, {c: F.col(c) for c in cols}, sources=cols)
    if "hashtags" in cols:
        out = out.withColumn("has_hashtag", F.coalesce(F.size("hashtags") > 0, F.lit(False)))
    return out


def posts_with(documents: DataFrame, derived: dict[str, Column], sources: Sequence[str] = ("text",),
               shared: dict[str, Column] | None = None) -> DataFrame:
    """One row per post ``id``: ``id, ts`` and columns derived from each document.

    ``derived`` expressions read the document fields named in ``sources``
    (``text``, ``full_text``, ``author`` and others) and are computed
    per document before the copies are resolved, so the shuffle that picks the
    greatest ``_id`` moves only what the analysis needs (a hashtag array or a
    few counts) instead of whole texts. ``shared`` columns (a token array, say)
    are computed once per document in an earlier step for ``derived`` to read.
    """
    fields = _fields()
    needed = ["ts", "text", *[c for c in sources if c not in ("ts", "text")]]
    docs = documents.select("id", "_id", *[fields[c].alias(c) for c in needed])
    kept = docs.where(F.col("text").isNotNull() & F.col("ts").isNotNull())
    if shared:
        kept = kept.select("id", "_id", "ts", *needed[1:], *[expr.alias(n) for n, expr in shared.items()])
    names = list(derived)
    values = kept.select("id", "_id", "ts", *[expr.alias(n) for n, expr in derived.items()])
    best = values.groupBy("id").agg(F.max_by(F.struct("ts", *names), F.col("_id")).alias("_doc"))
    return best.select("id", F.col("_doc.ts").alias("ts"), *[F.col(f"_doc.{n}").alias(n) for n in names])


def lost_hashtags(archive_posts: DataFrame) -> DataFrame:
    """``hashtag, lost, posts``: occurrences in the full text beyond the cut text.

    Per post and distinct hashtag of the full text, the surplus of occurrences
    over the visible text is counted when positive; no shuffle happens before
    the final aggregation by hashtag.
    """
    full = hashtags_of("full_text")
    seen = hashtags_of("text")
    per_post = (archive_posts.where(F.col("full_text").isNotNull())
                .select(F.inline(F.transform(F.array_distinct(full), lambda h: F.struct(
                    h.alias("hashtag"),
                    (F.size(F.filter(full, lambda x: x == h)) - F.size(F.filter(seen, lambda x: x == h)))
                    .alias("surplus"))))))
    return (per_post.where(F.col("surplus") > 0)
            .groupBy("hashtag")
            .agg(F.sum("surplus").cast("bigint").alias("lost"), F.count(F.lit(1)).alias("posts")))


def replay_lines(documents: DataFrame) -> DataFrame:
    """``line_no, arrived_at, value``: each post's document as one JSON line.

    One document per post id (greatest ``_id``), ordered by event time then id,
    numbered across the cluster; ``arrived_at`` is the event time, so a replay
    delivers each post when it was written. Only ``(id, time)`` pairs are
    ranked; the JSON documents join back by ``id``, on the side that is already
    partitioned by ``id`` after resolving copies.
    """
    doc_cols = [c for c in documents.columns if c != "_id"]
    ts = event_time(F.col("timestamp_ms"), F.col("created_at"))
    usable = F.col("text").isNotNull() & ts.isNotNull()
    times = (documents.where(usable).select("id", "_id", ts.alias("ts"))
             .groupBy("id").agg(F.max_by("ts", "_id").alias("arrived_at")))
    ranked = global_rank(times, [F.col("arrived_at").asc(), F.col("id").asc()], name="line_no")
    docs = (documents.where(usable).select("id", "_id", F.to_json(F.struct(*doc_cols)).alias("value"))
            .groupBy("id").agg(F.max_by("value", "_id").alias("value")))
    return (docs.join(ranked, "id")
            .select(F.col("line_no").cast("bigint").alias("line_no"), "arrived_at", "value"))
