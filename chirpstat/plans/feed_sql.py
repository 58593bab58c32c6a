"""Reference SQL (DuckDB dialect) for the feed jobs, used to test them.

Each constant states, in plain SQL over the stored tables registered as views
under their own names, what the matching job in ``chirpstat.plans.feed``
returns. The SQL is written independently of the Spark code: it parses JSON
with DuckDB's own functions and counts by brute force (tokens unnested, every
token compared with every alias).
"""

from __future__ import annotations

from chirpstat.functions.text import (ACCENTED_LOWER, ACCENTED_UPPER, MENTION_DELETED, PLAIN_LOWER,
                                      PLAIN_UPPER)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def fold_sql(x: str) -> str:
    """Accent folding: drop combining marks, then map accented letters."""
    return (f"translate(regexp_replace({x}, '\\p{{M}}', '', 'g'), "
            f"{_q(ACCENTED_LOWER + ACCENTED_UPPER)}, {_q(PLAIN_LOWER + PLAIN_UPPER)})")


def lower_sql(x: str) -> str:
    """Lower-case with the full Unicode mapping of dotted capital I (i + combining dot)."""
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


def mention_tokens_sql(x: str) -> str:
    deleted = f"translate({x}, {_q(MENTION_DELETED)}, '')"
    return f"string_split({lower_sql(fold_sql(deleted))}, ' ')"


def hashtags_sql(x: str) -> str:
    return f"list_filter(string_split({x}, ' '), lambda t: starts_with(t, '#'))"


def window_sql(ts: str, preset: str) -> str:
    return (f"time_bucket(to_seconds((SELECT window_seconds FROM run_presets WHERE preset = {_q(preset)})), "
            f"{ts}, TIMESTAMP '1970-01-01')")


def tracked_sql(text: str, preset: str = "script") -> str:
    keys = f"(SELECT list_transform(keywords, lambda k: {lower_sql(fold_sql('k'))}) FROM run_presets WHERE preset = {_q(preset)})"
    pieces = f"regexp_split_to_array({lower_sql(fold_sql(text))}, '[^\\p{{L}}\\p{{N}}_]+')"
    return f"len(list_intersect({pieces}, {keys})) > 0"


def flag_sql(text: str, preset: str = "script") -> str:
    keys = f"(SELECT keywords FROM run_presets WHERE preset = {_q(preset)})"
    return f"coalesce(len(list_intersect(string_split(replace({fold_sql(text)}, '#', ''), ' '), {keys})) > 0, false)"


_INT_OK = "({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(doc, '{p}') AS BIGINT) IS NOT NULL)"

# Every feed line with its JSON types, event time and status; then the posts.
FEED_CTES = f"""
raw AS (
  SELECT line_no, arrived_at, value, CASE WHEN coalesce(json_valid(value), false) THEN value END AS parsed
  FROM feed_lines
),
lines AS (
  SELECT line_no, arrived_at, value, coalesce(json_type(parsed) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
  FROM raw
),
typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(doc, '$.id') END AS id_t,
    CASE WHEN is_obj THEN json_type(doc, '$.text') END AS text_t,
    CASE WHEN is_obj THEN json_type(doc, '$.timestamp_ms') END AS tsms_t,
    CASE WHEN is_obj THEN json_type(doc, '$.created_at') END AS cat_t,
    CASE WHEN is_obj THEN json_type(doc, '$.user') END AS user_t,
    CASE WHEN is_obj THEN json_type(doc, '$.user.followers_count') END AS fol_t,
    CASE WHEN is_obj THEN json_type(doc, '$.entities') END AS ent_t,
    CASE WHEN is_obj THEN json_type(doc, '$.entities.hashtags') END AS ht_t
  FROM lines
),
checked AS (
  SELECT *,
    NOT is_obj
    OR (id_t IS NOT NULL AND id_t <> 'NULL' AND NOT {_INT_OK.format(t='id_t', p='$.id')})
    OR (fol_t IS NOT NULL AND fol_t <> 'NULL' AND NOT {_INT_OK.format(t='fol_t', p='$.user.followers_count')})
    OR (tsms_t IS NOT NULL AND tsms_t NOT IN ('NULL', 'VARCHAR'))
    OR (cat_t IS NOT NULL AND cat_t NOT IN ('NULL', 'VARCHAR'))
    OR (user_t IS NOT NULL AND user_t NOT IN ('NULL', 'OBJECT'))
    OR (ent_t IS NOT NULL AND ent_t NOT IN ('NULL', 'OBJECT'))
    OR (ht_t IS NOT NULL AND ht_t <> 'NULL' AND NOT (ht_t = 'ARRAY' AND coalesce(list_bool_and(list_transform(
          CAST(json_extract(doc, '$.entities.hashtags') AS JSON[]),
          lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true)))
    OR (text_t IS NOT NULL AND text_t NOT IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')) AS bad,
    coalesce(
      CASE WHEN tsms_t = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.timestamp_ms'), '[0-9]{{13}}')
           THEN epoch_ms(CAST(json_extract_string(doc, '$.timestamp_ms') AS BIGINT)) END,
      CASE WHEN cat_t = 'VARCHAR' AND regexp_matches(json_extract_string(doc, '$.created_at'), '^[A-Z][a-z]{{2}} ')
           THEN timezone('UTC', try_strptime(json_extract_string(doc, '$.created_at'), '%a %b %d %H:%M:%S %z %Y')) END
    ) AS ev_ts
  FROM typed
),
classified AS (
  SELECT line_no, arrived_at, value, doc, ev_ts,
    CASE WHEN bad THEN 'malformed'
         WHEN text_t IS NULL OR text_t = 'NULL' THEN 'missing_text'
         WHEN ev_ts IS NULL THEN 'missing_time'
         ELSE 'valid' END AS status
  FROM checked
),
all_posts AS (
  SELECT line_no, arrived_at, status,
         CAST(json_extract_string(doc, '$.id') AS BIGINT) AS id,
         ev_ts AS ts,
         json_extract_string(doc, '$.text') AS text,
         CAST(json_extract_string(doc, '$.user.followers_count') AS BIGINT) AS followers,
         CASE WHEN len(json_extract_string(doc, '$.entities.hashtags[*].text')) > 0
              THEN json_extract_string(doc, '$.entities.hashtags[*].text') END AS hashtags,
         CAST(json_extract(doc, '$.retweeted') AS BOOLEAN) AS retweeted
  FROM classified WHERE status IN ('valid', 'missing_time')
),
posts AS (SELECT * FROM all_posts WHERE status = 'valid')
"""


def with_feed(body: str) -> str:
    """A query over the feed CTEs."""
    return f"WITH {FEED_CTES}{body}"


VALIDATE_RECORDS_SQL = with_feed("SELECT line_no, status FROM classified")

REJECT_SUMMARY_SQL = with_feed("""
SELECT status, count(*)::BIGINT AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM classified GROUP BY status""")

PARSE_POSTS_SQL = with_feed("SELECT line_no, id, ts, text, followers FROM posts")

PROJECT_POSTS_SQL = with_feed("""
SELECT line_no, followers, text, hashtags, coalesce(len(hashtags) > 0, false) AS has_hashtag FROM posts""")

PREVIEW_POSTS_SQL = with_feed("SELECT line_no, text, hashtags FROM posts ORDER BY line_no LIMIT 10")

LEGACY_PROJECTION_SQL = with_feed("""
SELECT line_no, text, coalesce(hashtags, CAST([] AS VARCHAR[])) AS hashtags, retweeted FROM posts""")

FOLD_ACCENTS_SQL = with_feed(f"SELECT line_no, {fold_sql('text')} AS folded FROM posts")

NORMALIZED_TOKENS_SQL = with_feed(f"""
SELECT line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token
FROM (SELECT line_no, {mention_tokens_sql('text')} AS toks FROM posts)""")

SPACE_TOKENS_SQL = with_feed("""
SELECT line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token
FROM (SELECT line_no, string_split(text, ' ') AS toks FROM posts)""")


def _hashtag_counts(preset: str = "notebook", source: str = "posts", ts: str = "ts") -> str:
    return f"""
occ AS (SELECT {window_sql(ts, preset)} AS window_start, unnest({hashtags_sql('text')}) AS hashtag FROM {source}),
counts AS (SELECT window_start, hashtag, count(*)::BIGINT AS count FROM occ GROUP BY ALL)
"""


HASHTAG_COUNTS_SQL = with_feed(f", {_hashtag_counts()} SELECT * FROM counts")

TOP_HASHTAGS_SQL = with_feed(f""", {_hashtag_counts()},
ranked AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS INTEGER) AS rank,
                  hashtag, count FROM counts)
SELECT * FROM ranked WHERE rank <= (SELECT coalesce(top_k, 2147483647) FROM run_presets WHERE preset = 'notebook')""")


def _mention_counts(kind_sql: str, preset: str = "notebook", source: str = "posts") -> str:
    return f"""
toks AS (SELECT {window_sql('ts', preset)} AS window_start, unnest({mention_tokens_sql('text')}) AS token FROM {source}),
win AS (SELECT window_start, count(*) AS tokens FROM toks GROUP BY ALL),
ents AS (SELECT entity, aliases FROM watch_entities WHERE kind = {kind_sql}),
hits AS (SELECT t.window_start, e.entity,
                count(*) FILTER (WHERE len(list_filter(e.aliases, lambda a: contains(t.token, a))) > 0) AS mentions
         FROM toks t CROSS JOIN ents e GROUP BY ALL),
mcounts AS (SELECT h.window_start, h.entity, h.mentions::BIGINT AS mentions, (w.tokens - h.mentions)::BIGINT AS other_tokens
            FROM hits h JOIN win w USING (window_start))
"""


PRESET_KIND = "(SELECT entity_kind FROM run_presets WHERE preset = 'notebook')"

CANDIDATE_MENTIONS_SQL = with_feed(f", {_mention_counts(_q('candidate'))} SELECT * FROM mcounts")
PARTY_MENTIONS_SQL = with_feed(f", {_mention_counts(_q('party'))} SELECT * FROM mcounts")

MENTION_BUCKETS_SQL = with_feed(f", {_mention_counts(PRESET_KIND)}" + """
SELECT window_start, entity, true AS matched, mentions AS count FROM mcounts WHERE mentions > 0
UNION ALL
SELECT window_start, entity, false AS matched, other_tokens AS count FROM mcounts WHERE other_tokens > 0""")

MENTION_SHARE_SQL = with_feed(f", {_mention_counts(PRESET_KIND)}" + """
SELECT window_start, entity, mentions,
       CASE WHEN mentions + other_tokens > 0 THEN mentions / (mentions + other_tokens) ELSE 0.0 END::DOUBLE AS share
FROM mcounts""")

LATEST_WINDOW_MENTIONS_SQL = with_feed(f", {_mention_counts(PRESET_KIND)}" + """
SELECT * FROM mcounts WHERE window_start = (SELECT max(window_start) FROM mcounts)""")

MENTION_REACH_SQL = with_feed(f""",
pw AS (SELECT line_no, {window_sql('ts', 'notebook')} AS window_start, coalesce(followers, 0) AS f FROM posts),
ptoks AS (SELECT line_no, unnest({mention_tokens_sql('text')}) AS token FROM posts),
hits AS (SELECT DISTINCT p.line_no, e.entity FROM ptoks p JOIN watch_entities e
         ON e.kind = {PRESET_KIND} AND len(list_filter(e.aliases, lambda a: contains(p.token, a))) > 0),
cells AS (SELECT DISTINCT pw.window_start, e.entity FROM pw CROSS JOIN watch_entities e WHERE e.kind = {PRESET_KIND})
SELECT c.window_start, c.entity, count(h.line_no)::BIGINT AS posts, coalesce(sum(pw.f) FILTER (WHERE h.line_no IS NOT NULL), 0)::BIGINT AS followers
FROM cells c LEFT JOIN (hits h JOIN pw USING (line_no)) ON h.entity = c.entity AND pw.window_start = c.window_start
GROUP BY ALL""")

ENTITY_TOKEN_MATCHES_SQL = with_feed(f""",
toks AS (SELECT line_no, CAST(generate_subscripts(tk, 1) AS INTEGER) AS position, unnest(tk) AS token
         FROM (SELECT line_no, {mention_tokens_sql('text')} AS tk FROM posts))
SELECT t.line_no, t.position, e.entity, e.kind, t.token
FROM toks t JOIN watch_entities e ON len(list_filter(e.aliases, lambda a: contains(t.token, a))) > 0""")

WINDOW_TOKEN_TOTALS_SQL = with_feed(f"""
SELECT {window_sql('ts', 'notebook')} AS window_start, count(*)::BIGINT AS posts,
       sum(len({mention_tokens_sql('text')}))::BIGINT AS tokens, sum(len({hashtags_sql('text')}))::BIGINT AS hashtags
FROM posts GROUP BY ALL""")

TRACK_KEYWORDS_SCRIPT_SQL = with_feed(f"SELECT line_no, id FROM posts WHERE {tracked_sql('text', 'script')}")
TRACK_KEYWORDS_NOTEBOOK_SQL = with_feed(f"SELECT line_no, id FROM posts WHERE {tracked_sql('text', 'notebook')}")
KEYWORD_FLAG_SQL = with_feed(f"SELECT line_no, {flag_sql('text')} AS has_keyword FROM posts")
KEYWORD_MATCH_AUDIT_SQL = with_feed(f"""
SELECT tracked, flagged, count(*)::BIGINT AS posts
FROM (SELECT {tracked_sql('text')} AS tracked, {flag_sql('text')} AS flagged FROM posts) GROUP BY ALL""")

TRACKED = f", tracked AS (SELECT * FROM posts WHERE {tracked_sql('text', 'script')})"

TRACKED_HASHTAG_COUNTS_SQL = with_feed(f"{TRACKED}, {_hashtag_counts(source='tracked')} SELECT * FROM counts")
TRACKED_CANDIDATE_MENTIONS_SQL = with_feed(
    f"{TRACKED}, {_mention_counts(_q('candidate'), preset='script', source='tracked')} SELECT * FROM mcounts")

_LEADERBOARD = """
SELECT hashtag, count(*)::BIGINT AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, hashtag) AS INTEGER) AS rank
FROM (SELECT unnest(list_filter(string_split(text, ' '), lambda t: starts_with(t, '#'))) AS hashtag FROM {src})
GROUP BY hashtag"""

HASHTAG_LEADERBOARD_SQL = with_feed(_LEADERBOARD.format(src="posts"))
TRACKED_HASHTAG_LEADERBOARD_SQL = with_feed(TRACKED + _LEADERBOARD.format(src="tracked"))

TOP_HASHTAG_TOTALS_SQL = with_feed(f""", {_hashtag_counts()},
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rank FROM counts)
SELECT hashtag, sum(count)::BIGINT AS count FROM ranked
WHERE rank <= (SELECT coalesce(top_k, 2147483647) FROM run_presets WHERE preset = 'notebook') GROUP BY hashtag""")

MERGE_HASHTAG_COUNTS_SQL = with_feed(f""", {_hashtag_counts()},
firsts AS (SELECT DISTINCT window_start FROM counts ORDER BY window_start LIMIT 2)
SELECT hashtag, sum(count)::BIGINT AS count FROM counts WHERE window_start IN (SELECT window_start FROM firsts)
GROUP BY hashtag""")

HASHTAG_TREND_SQL = with_feed(f""", {_hashtag_counts()}
SELECT c.window_start, c.hashtag, c.count, coalesce(p.count, 0)::BIGINT AS previous_count,
       (c.count - coalesce(p.count, 0))::BIGINT AS change
FROM counts c LEFT JOIN counts p ON p.hashtag = c.hashtag
  AND p.window_start = c.window_start - to_seconds((SELECT window_seconds FROM run_presets WHERE preset = 'notebook'))""")

LATE_LINES_SQL = with_feed("""
SELECT line_no, ts, (epoch_us(seen) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM (SELECT line_no, ts, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM posts)
WHERE ts < seen - to_seconds((SELECT watermark_seconds FROM run_presets WHERE preset = 'notebook'))""")


LATE_LINE_RATE_SQL = with_feed(f"""
SELECT {window_sql("timezone('UTC', arrived_at)", 'notebook')} AS window_start, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE late)::BIGINT AS late_lines,
       (count(*) FILTER (WHERE late))::DOUBLE / count(*) AS late_share
FROM (SELECT arrived_at, coalesce(ts < max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                                  - to_seconds((SELECT watermark_seconds FROM run_presets WHERE preset = 'notebook')),
                                  false) AS late
      FROM posts)
GROUP BY ALL""")


def _grid(n_sql: str | None) -> str:
    limit = "" if n_sql is None else f"WHERE window_no <= {n_sql}"
    return f""", {_mention_counts(PRESET_KIND)},
ws AS (SELECT (SELECT window_seconds FROM run_presets WHERE preset = 'notebook') AS s),
span AS (SELECT min(window_start) AS lo, max(window_start) AS hi FROM mcounts),
wins AS (SELECT unnest(generate_series(lo, hi, to_seconds((SELECT s FROM ws)))) AS window_start FROM span),
cells AS (SELECT w.window_start, e.entity FROM wins w CROSS JOIN watch_entities e WHERE e.kind = {PRESET_KIND}),
grid AS (SELECT c.window_start, c.entity, coalesce(m.mentions, 0)::BIGINT AS mentions,
                CAST((epoch(c.window_start) - epoch((SELECT lo FROM span))) / (SELECT s FROM ws) + 1 AS INTEGER) AS window_no
         FROM cells c LEFT JOIN mcounts m USING (window_start, entity)),
kept AS (SELECT * FROM grid {limit}),
evolution AS (SELECT entity, window_no, window_start, mentions,
                     sum(mentions) OVER (PARTITION BY entity ORDER BY window_no)::BIGINT AS cumulative FROM kept)
"""


MENTION_GRID_SQL = with_feed(_grid(None) + "SELECT window_start, entity, mentions FROM grid")
MENTION_EVOLUTION_SQL = with_feed(
    _grid("(SELECT windows_reported FROM run_presets WHERE preset = 'notebook')") + "SELECT * FROM evolution")
MENTION_MATRIX_SQL = with_feed(_grid("5") + "SELECT entity, " + ", ".join(
    f"max(CASE WHEN window_no = {i} THEN cumulative END)::BIGINT AS total_{i}" for i in range(1, 6))
    + " FROM evolution GROUP BY entity")

HASHTAG_ENTITY_COOCCURRENCE_SQL = with_feed(f""",
ptoks AS (SELECT line_no, unnest({mention_tokens_sql('text')}) AS token FROM posts),
mentioning AS (SELECT DISTINCT p.line_no, e.entity FROM ptoks p JOIN watch_entities e
               ON e.kind = 'party' AND len(list_filter(e.aliases, lambda a: contains(p.token, a))) > 0),
occ AS (SELECT line_no, unnest({hashtags_sql('text')}) AS hashtag FROM posts)
SELECT m.entity, o.hashtag, count(*)::BIGINT AS count FROM mentioning m JOIN occ o USING (line_no) GROUP BY ALL""")

LATEST_WINDOW_SQL = with_feed(f""", {_hashtag_counts()}
SELECT * FROM counts WHERE window_start = (SELECT max({window_sql('ts', 'notebook')}) FROM posts)""")

ARRIVAL_TIME_HASHTAG_COUNTS_SQL = with_feed(
    f", arrivals AS (SELECT *, timezone('UTC', arrived_at) AS arrived FROM all_posts), "
    f"{_hashtag_counts(source='arrivals', ts='arrived')} SELECT * FROM counts")

STREAM_RUNNING_TOTALS_SQL = with_feed("""
SELECT hashtag, count(*)::BIGINT AS count
FROM (SELECT unnest(list_filter(string_split(text, ' '), lambda t: starts_with(t, '#'))) AS hashtag FROM posts)
GROUP BY hashtag""")

STREAM_CANDIDATE_MENTIONS_SQL = with_feed(f", {_mention_counts(_q('candidate'), preset='script')} SELECT * FROM mcounts")

STREAM_MENTION_RUNNING_TOTALS_SQL = with_feed(f""",
toks AS (SELECT unnest({mention_tokens_sql('text')}) AS token FROM posts),
ents AS (SELECT entity, aliases FROM watch_entities WHERE kind = {PRESET_KIND})
SELECT e.entity, count(t.token)::BIGINT AS mentions
FROM ents e LEFT JOIN toks t ON len(list_filter(e.aliases, lambda a: contains(t.token, a))) > 0
GROUP BY e.entity""")

STREAM_CARRIED_TOTALS_SQL = with_feed(""",
feed_counts AS (SELECT hashtag, count(*) AS n
                FROM (SELECT unnest(list_filter(string_split(text, ' '), lambda t: starts_with(t, '#'))) AS hashtag FROM posts)
                GROUP BY hashtag)
SELECT coalesce(p.hashtag, f.hashtag) AS hashtag, (coalesce(p.count, 0) + coalesce(f.n, 0))::BIGINT AS count
FROM prior_hashtag_totals p FULL OUTER JOIN feed_counts f ON p.hashtag = f.hashtag""")

STREAM_QUARANTINE_SQL = with_feed("SELECT line_no, status, value FROM classified WHERE status <> 'valid'")

STREAM_KEYWORD_FILTER_SQL = with_feed(
    f"SELECT line_no, id, ts, text, followers FROM posts WHERE {tracked_sql('text', 'script')}")

FEED_INGEST_SQL = with_feed("""
SELECT c.line_no, c.status,
       CASE WHEN c.status <> 'malformed' THEN TRY_CAST(json_extract_string(c.doc, '$.id') AS BIGINT) END AS id,
       CASE WHEN c.status <> 'malformed' THEN c.ev_ts END AS ts,
       CASE WHEN c.status = 'valid' THEN json_extract_string(c.doc, '$.text') END AS text
FROM classified c""")

FEED_RELAY_SQL = with_feed("SELECT c.line_no, c.value FROM classified c WHERE c.status = 'valid'")

SCRIPT_RECEIVER_SQL = with_feed(f""", {_mention_counts(_q('candidate'), preset='script')},
ws AS (SELECT (SELECT window_seconds FROM run_presets WHERE preset = 'script') AS s),
span AS (SELECT min(window_start) AS lo FROM mcounts),
wins AS (SELECT unnest(generate_series(lo, lo + to_seconds(4 * (SELECT s FROM ws)), to_seconds((SELECT s FROM ws)))) AS window_start FROM span),
cells AS (SELECT w.window_start, e.entity FROM wins w CROSS JOIN watch_entities e WHERE e.kind = 'candidate'),
grid AS (SELECT c.entity, CAST((epoch(c.window_start) - epoch((SELECT lo FROM span))) / (SELECT s FROM ws) + 1 AS INTEGER) AS window_no,
                c.window_start, coalesce(m.mentions, 0)::BIGINT AS mentions
         FROM cells c LEFT JOIN mcounts m USING (window_start, entity))
SELECT entity, window_no, window_start, mentions,
       sum(mentions) OVER (PARTITION BY entity ORDER BY window_no)::BIGINT AS cumulative FROM grid""")

NOTEBOOK_RECEIVER_SQL = with_feed(f""", {_hashtag_counts()},
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rank FROM counts)
SELECT hashtag, sum(count)::BIGINT AS count, count(*)::BIGINT AS windows FROM ranked WHERE rank <= 5 GROUP BY hashtag""")

ENTITY_HASHTAG_SHARE_SQL = with_feed(f""",
ptoks AS (SELECT line_no, unnest({mention_tokens_sql('text')}) AS token FROM posts),
mentioning AS (SELECT DISTINCT p.line_no, e.entity FROM ptoks p JOIN watch_entities e
               ON e.kind = 'party' AND len(list_filter(e.aliases, lambda a: contains(p.token, a))) > 0),
placed AS (SELECT line_no, {window_sql('ts', 'notebook')} AS window_start FROM posts),
every AS (SELECT window_start, entity, count(*) AS entity_posts FROM mentioning JOIN placed USING (line_no) GROUP BY ALL),
tags AS (SELECT DISTINCT line_no, unnest({hashtags_sql('text')}) AS hashtag FROM posts)
SELECT window_start, entity, hashtag, count(*)::BIGINT AS posts, any_value(entity_posts)::BIGINT AS entity_posts,
       count(*) / any_value(entity_posts) AS share
FROM mentioning JOIN placed USING (line_no) JOIN tags USING (line_no) JOIN every USING (window_start, entity) GROUP BY ALL""")

WINDOW_REPORT_SQL = with_feed(f""", {_hashtag_counts(preset='script')},
{_mention_counts("(SELECT entity_kind FROM run_presets WHERE preset = 'script')", preset='script')},
every AS (SELECT window_start, 'hashtag' AS section, hashtag AS name, count FROM counts
          UNION ALL SELECT window_start, 'mention', entity, mentions FROM mcounts)
SELECT window_start, section,
       row_number() OVER (PARTITION BY window_start, section ORDER BY count DESC, name)::INTEGER AS position, name, count FROM every""")

PARTY_POSTS_SQL = with_feed(f""",
ptoks AS (SELECT line_no, ts, unnest({mention_tokens_sql('text')}) AS token FROM posts)
SELECT {window_sql('ts', 'daily')} AS window_start, e.entity, count(DISTINCT line_no)::BIGINT AS posts
FROM ptoks p JOIN watch_entities e ON e.kind = 'party' AND len(list_filter(e.aliases, lambda a: contains(p.token, a))) > 0 GROUP BY ALL""")

# Windows of an hour that start every few minutes; each post is counted in every window that holds it.
TRENDING_HASHTAGS_SQL = f"""WITH {FEED_CTES},
preset AS (SELECT slide_seconds AS slide, top_k FROM run_presets WHERE preset = 'notebook'),
used AS (SELECT floor(epoch(ev_ts))::BIGINT AS second, TRY_CAST(json_extract_string(doc, '$.user.id') AS BIGINT) AS account,
                unnest({hashtags_sql("json_extract_string(doc, '$.text')")}) AS hashtag
         FROM classified WHERE status = 'valid' AND json_type(doc, '$.user.id') IN ('BIGINT', 'UBIGINT')),
held AS (SELECT unnest(range(second - second % slide + slide, second + 3600 + 1, slide)) AS ends, hashtag, account FROM used, preset WHERE account IS NOT NULL),
counted AS (SELECT ends, hashtag, count(DISTINCT account)::BIGINT AS accounts FROM held GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ends ORDER BY accounts DESC, hashtag)::INTEGER AS rank FROM counted)
SELECT epoch_ms(ends * 1000) AS window_end, rank, hashtag, accounts FROM ranked, preset WHERE top_k IS NULL OR rank <= top_k"""
