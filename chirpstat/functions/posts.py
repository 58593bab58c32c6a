"""Decoding and validating one JSON post per line with built-in expressions.

A line is parsed once with ``from_json`` and a fixed schema. Fields whose exact
JSON type decides validity (``text``, ``timestamp_ms``, ``created_at``) are read
as ``VARIANT``, so a number is told apart from a string; typed fields (``id``,
``user.followers_count``, the objects and the hashtag array) make the parser
flag the record in the corrupt-record column when their JSON type is wrong.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
MALFORMED = "malformed"
MISSING_TEXT = "missing_text"
MISSING_TIME = "missing_time"
STATUSES = (VALID, MALFORMED, MISSING_TEXT, MISSING_TIME)

CORRUPT = "_corrupt"

# The fields of a post the analyses read. Unlisted fields are skipped by the
# parser; ``retweeted`` and the user's ``id`` are variants so a stray type never rejects a line.
# A line is read as the middle one of three array elements. The others hold a hash of the
# line as their id, so a line that closes the array or adds elements shows.
POSTS = "posts"
POST_SCHEMA = (
    f"{POSTS} ARRAY<STRUCT<id: BIGINT, text: VARIANT, timestamp_ms: VARIANT, created_at: VARIANT, retweeted: VARIANT, "
    "user: STRUCT<id: VARIANT, followers_count: BIGINT>, "
    "entities: STRUCT<hashtags: ARRAY<STRUCT<text: VARIANT>>>>>, "
    f"{CORRUPT} STRING"
)

# ``created_at`` looks like ``Sat Mar 07 20:00:00 +0000 2026``. Spark's parser
# cannot read a day-name field, so the whole text is checked by pattern first.
CREATED_AT = (r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
              r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}\z")
CREATED_AT_REST = "MMM dd HH:mm:ss Z yyyy"

NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_post(value: Column | str) -> Column:
    """``line``: the line's objects between two marks, and whether parsing failed; ``mark``: the marks' id."""
    v = F.col(value) if isinstance(value, str) else value
    mark = F.xxhash64(v)
    wrapped = F.concat(F.lit(f'{{"{POSTS}":[{{"id":'), mark, F.lit("},"), v, F.lit(',{"id":'), mark, F.lit("}]}"))
    line = F.from_json(wrapped, POST_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.struct(line.alias("line"), mark.alias("mark"))


def _kind(variant: Column) -> Column:
    """JSON type name of a variant (``STRING``, ``BIGINT``, ``VOID`` for null)."""
    return F.schema_of_variant(variant)


def _absent_or_null(variant: Column) -> Column:
    return variant.isNull() | (_kind(variant) == "VOID")


def event_time(timestamp_ms: Column, created_at: Column) -> Column:
    """Event time from string fields: 13-digit epoch ms, else ``created_at``."""
    from_ms = F.when(timestamp_ms.rlike(r"\A[0-9]{13}\z"),
                     F.timestamp_millis(timestamp_ms.try_cast("bigint")))
    from_text = F.when(created_at.rlike(CREATED_AT),
                       F.try_to_timestamp(F.substring(created_at, 5, 1 << 20), F.lit(CREATED_AT_REST)))
    return F.coalesce(from_ms, from_text)


def string_field(variant: Column) -> Column:
    """The value of a variant that holds a JSON string, else NULL."""
    return F.when(_kind(variant) == "STRING", variant.cast("string"))


def post_columns(parsed: Column | str, value: Column | str) -> dict[str, Column]:
    """Named columns derived from the parsed struct of the line ``value``, including ``status``.

    Status, first that applies: ``malformed`` (blank, broken, not one object,
    or a present non-null field of the wrong JSON type; a number as ``text`` is
    allowed), ``missing_text``, ``missing_time``, else ``valid``. A number as
    ``text`` keeps all digits of whole numbers; a fraction loses closing zeros.
    """
    both = F.col(parsed) if isinstance(parsed, str) else parsed
    line, mark = both["line"], both["mark"]
    marked = (F.size(line[POSTS]) == 3) & (F.get(line[POSTS], F.lit(0))["id"] == mark) & (F.get(line[POSTS], F.lit(2))["id"] == mark)
    p = F.get(line[POSTS], F.lit(1))
    text_v = p["text"]
    ts_ms_v = p["timestamp_ms"]
    created_v = p["created_at"]
    text_kind = _kind(text_v)
    ts = event_time(string_field(ts_ms_v), string_field(created_v))
    wrong_type = (
        line[CORRUPT].isNotNull() | ~F.coalesce(marked, F.lit(False))
        | ~(_absent_or_null(ts_ms_v) | (_kind(ts_ms_v) == "STRING"))
        | ~(_absent_or_null(created_v) | (_kind(created_v) == "STRING"))
        | ~(_absent_or_null(text_v) | (text_kind == "STRING") | text_kind.rlike(NUMERIC_KINDS))
    )
    status = (F.when(p.isNull() | wrong_type, F.lit(MALFORMED))
              .when(_absent_or_null(text_v), F.lit(MISSING_TEXT))
              .when(ts.isNull(), F.lit(MISSING_TIME))
              .otherwise(F.lit(VALID)))
    hashtag_texts = F.transform(p["entities"]["hashtags"], lambda h: h["text"].cast("string"))
    return {
        "status": status,
        "id": p["id"],
        "ts": ts,
        "text": F.when(text_kind.rlike(NUMERIC_KINDS), F.get_json_object(value, "$.text")).otherwise(text_v.cast("string")),
        "author": F.when(_kind(p["user"]["id"]) == "BIGINT", p["user"]["id"].cast("bigint")),
        "followers": p["user"]["followers_count"],
        "hashtags": F.when(F.size(hashtag_texts) > 0, hashtag_texts),
        "retweeted": F.try_variant_get(p["retweeted"], "$", "boolean"),
    }
