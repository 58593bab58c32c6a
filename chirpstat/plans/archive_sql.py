"""Reference SQL (DuckDB dialect) for the archive jobs, used to test them.

Written independently of the Spark code over the stored tables registered as
views under their own names; copies are resolved with a window function.
"""

from __future__ import annotations

from chirpstat.plans.feed_sql import _q, hashtags_sql, mention_tokens_sql, window_sql

ARCHIVE_CTES = """
docs AS (
  SELECT id, _id, text, extended_tweet.full_text AS full_text, "user".followers_count AS followers,
         CASE WHEN len(list_transform(entities.hashtags, lambda h: h.text)) > 0
              THEN list_transform(entities.hashtags, lambda h: h.text) END AS hashtags,
         coalesce(
           CASE WHEN regexp_full_match(timestamp_ms, '[0-9]{13}') THEN epoch_ms(CAST(timestamp_ms AS BIGINT)) END,
           CASE WHEN regexp_matches(created_at, '^[A-Z][a-z]{2} ')
                THEN timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) END) AS ts
  FROM tweets
),
aposts AS (
  SELECT * FROM docs WHERE text IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id DESC) = 1
)
"""


def with_archive(body: str) -> str:
    return f"WITH {ARCHIVE_CTES}{body}"


def _counts(text: str = "text", preset: str = "notebook") -> str:
    return f"""
occ AS (SELECT {window_sql('ts', preset)} AS window_start, unnest({hashtags_sql(text)}) AS hashtag FROM aposts),
counts AS (SELECT window_start, hashtag, count(*)::BIGINT AS count FROM occ GROUP BY ALL)
"""


ARCHIVE_POSTS_SQL = with_archive("""
SELECT id, ts, text, followers, hashtags, coalesce(len(hashtags) > 0, false) AS has_hashtag FROM aposts""")

ARCHIVE_HASHTAG_COUNTS_SQL = with_archive(f", {_counts()} SELECT * FROM counts")

PARSED_HASHTAG_COUNTS_SQL = with_archive(f"""
SELECT window_start, hashtag, count(*)::BIGINT AS count
FROM (SELECT {window_sql('ts', 'notebook')} AS window_start, unnest(hashtags) AS hashtag FROM aposts)
GROUP BY ALL""")

FULL_TEXT_HASHTAG_COUNTS_SQL = with_archive(f", {_counts('coalesce(full_text, text)')} SELECT * FROM counts")

LOST_EXTENDED_HASHTAGS_SQL = with_archive(f""",
fc AS (SELECT id, hashtag, count(*) AS n
       FROM (SELECT id, unnest({hashtags_sql('full_text')}) AS hashtag FROM aposts WHERE full_text IS NOT NULL)
       GROUP BY ALL),
tc AS (SELECT id, hashtag, count(*) AS n
       FROM (SELECT id, unnest({hashtags_sql('text')}) AS hashtag FROM aposts WHERE full_text IS NOT NULL)
       GROUP BY ALL),
d AS (SELECT fc.id, fc.hashtag, fc.n - coalesce(tc.n, 0) AS surplus FROM fc LEFT JOIN tc USING (id, hashtag))
SELECT hashtag, sum(surplus)::BIGINT AS lost, count(*)::BIGINT AS posts FROM d WHERE surplus > 0 GROUP BY hashtag""")


def _mentions(preset: str) -> str:
    kind = f"(SELECT entity_kind FROM run_presets WHERE preset = {_q(preset)})"
    return f"""
toks AS (SELECT {window_sql('ts', preset)} AS window_start, unnest({mention_tokens_sql('text')}) AS token FROM aposts),
win AS (SELECT window_start, count(*) AS tokens FROM toks GROUP BY ALL),
ents AS (SELECT entity, aliases FROM watch_entities WHERE kind = {kind}),
hits AS (SELECT t.window_start, e.entity,
                count(*) FILTER (WHERE len(list_filter(e.aliases, lambda a: contains(t.token, a))) > 0) AS mentions
         FROM toks t CROSS JOIN ents e GROUP BY ALL),
mcounts AS (SELECT h.window_start, h.entity, h.mentions::BIGINT AS mentions, (w.tokens - h.mentions)::BIGINT AS other_tokens
            FROM hits h JOIN win w USING (window_start))
"""


ARCHIVE_PARTY_MENTIONS_SQL = with_archive(f", {_mentions('notebook')} SELECT * FROM mcounts")

ARCHIVE_MENTION_EVOLUTION_SQL = with_archive(f", {_mentions('daily')}" + """,
p AS (SELECT window_seconds AS s, windows_reported AS n, entity_kind AS kind FROM run_presets WHERE preset = 'daily'),
span AS (SELECT min(window_start) AS lo FROM mcounts),
nums AS (SELECT unnest(range(1, (SELECT n FROM p) + 1)) AS window_no),
cells AS (SELECT n.window_no, (SELECT lo FROM span) + to_seconds((n.window_no - 1) * (SELECT s FROM p)) AS window_start, e.entity
          FROM nums n CROSS JOIN watch_entities e WHERE e.kind = (SELECT kind FROM p)),
grid AS (SELECT c.entity, CAST(c.window_no AS INTEGER) AS window_no, c.window_start, coalesce(m.mentions, 0)::BIGINT AS mentions
         FROM cells c LEFT JOIN mcounts m USING (window_start, entity))
SELECT entity, window_no, window_start, mentions,
       sum(mentions) OVER (PARTITION BY entity ORDER BY window_no)::BIGINT AS cumulative FROM grid""")

ARCHIVE_BACKFILL_SQL = ARCHIVE_HASHTAG_COUNTS_SQL

MERGE_CARRIED_TOTALS_SQL = with_archive(f", {_counts()}" + """,
new AS (SELECT hashtag, sum(count) AS n, max(window_start) AS last_new FROM counts GROUP BY hashtag)
SELECT coalesce(p.hashtag, n.hashtag) AS hashtag, (coalesce(p.count, 0) + coalesce(n.n, 0))::BIGINT AS count,
       greatest(timezone('UTC', p.last_window_start), n.last_new) AS last_window_start
FROM prior_hashtag_totals p FULL OUTER JOIN new n ON p.hashtag = n.hashtag""")
