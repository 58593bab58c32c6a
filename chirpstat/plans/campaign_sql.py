"""Reference SQL (DuckDB dialect) for the campaign jobs, used to test them."""

from __future__ import annotations

from chirpstat.plans.archive_sql import ARCHIVE_CTES
from chirpstat.plans.feed_sql import FEED_CTES, MENTION_DELETED, _q, fold_sql, hashtags_sql, lower_sql, mention_tokens_sql

RETWEET_SPREAD_SQL = f"""WITH {ARCHIVE_CTES},
named AS (SELECT a.id, a.ts, a.text, coalesce(a.full_text, a.text) AS whole, t."user".id AS author, lower(t."user".screen_name) AS own,
                 regexp_extract(a.text, '(?s)\\ART @([A-Za-z0-9_]+): (.*)\\z', ['handle', 'message']) AS rt,
                 regexp_matches(a.text, '(?s)\\ART @([A-Za-z0-9_]+): (.*)\\z') AS repeats
          FROM aposts a JOIN tweets t USING (_id)),
told AS (SELECT lower(rt.handle) AS handle, rt.message AS message, count(*)::BIGINT AS retweets, count(DISTINCT author)::BIGINT AS accounts,
                min(ts) AS first_ts, max(ts) AS last_ts FROM named WHERE repeats GROUP BY ALL)
SELECT *, (SELECT min(s.id) FROM named s WHERE NOT s.repeats AND s.own = told.handle
           AND (s.whole = message OR (message LIKE '%…' AND starts_with(s.whole, left(message, length(message) - 1))))) AS source_id
FROM told"""

MERGE_FEED_INTO_ARCHIVE_SQL = f"""WITH {FEED_CTES}, {ARCHIVE_CTES},
fresh AS (SELECT id, ts, text, followers, hashtags FROM posts WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
merged AS (SELECT *, 'feed' AS origin FROM fresh
           UNION ALL SELECT id, ts, text, followers, hashtags, 'archive' FROM aposts WHERE id NOT IN (SELECT id FROM fresh))
SELECT id, ts, text, followers, hashtags, coalesce(len(hashtags) > 0, false) AS has_hashtag, origin FROM merged"""

REPLY_THREADS_SQL = f"""WITH RECURSIVE {ARCHIVE_CTES},
p AS (SELECT a.id, a.ts, t."user".id AS author, t.in_reply_to_status_id AS answers FROM aposts a JOIN tweets t USING (_id)),
below AS (SELECT DISTINCT answers AS root_id, answers AS id, 0 AS steps FROM p
          WHERE answers IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p q WHERE q.id = p.answers AND q.answers IS NOT NULL)
          UNION ALL SELECT b.root_id, p.id, b.steps + 1 FROM below b JOIN p ON p.answers = b.id)
SELECT root_id, count(p.id)::BIGINT AS posts, count(DISTINCT author)::BIGINT AS accounts, max(steps)::INTEGER AS depth,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM below LEFT JOIN p USING (id) GROUP BY root_id"""

ACCOUNT_NAME_MENTIONS_SQL = f"""WITH {ARCHIVE_CTES},
p AS (SELECT a.id, a.text, t."user".screen_name AS own, list_transform(t.entities.user_mentions, lambda m: m.screen_name) AS others
      FROM aposts a JOIN tweets t USING (_id)),
names AS (SELECT DISTINCT {lower_sql(fold_sql(f"translate(name, {_q(MENTION_DELETED)}, '')"))} AS name
          FROM (SELECT own AS name FROM p UNION SELECT unnest(others) FROM p)),
used AS (SELECT id, unnest({mention_tokens_sql('text')}) AS token FROM p),
found AS (SELECT token, name FROM (SELECT DISTINCT token FROM used) JOIN names ON name != '' AND contains(token, name))
SELECT name, count(*)::BIGINT AS mentions, count(DISTINCT id)::BIGINT AS posts FROM used JOIN found USING (token) GROUP BY name"""

HASHTAG_PICKUP_SQL = f"""WITH {ARCHIVE_CTES},
used AS (SELECT DISTINCT a.id, a.ts, t."user".id AS account_id, unnest({hashtags_sql('a.text')}) AS hashtag FROM aposts a JOIN tweets t USING (_id))
SELECT a.account_id, a.hashtag, count(DISTINCT a.id)::BIGINT AS posts, (count(b.id) FILTER (WHERE b.ts < a.ts))::BIGINT AS before,
       (count(b.id) FILTER (WHERE b.ts > a.ts))::BIGINT AS after
FROM used a LEFT JOIN used b ON a.hashtag = b.hashtag AND a.account_id != b.account_id
                            AND b.ts BETWEEN a.ts - INTERVAL 1 HOUR AND a.ts + INTERVAL 1 HOUR
WHERE a.account_id IS NOT NULL GROUP BY ALL"""

PARTY_BRIEFING_SQL = f"""WITH {ARCHIVE_CTES},
p AS (SELECT a.id, CAST(a.ts AS DATE) AS day, a.text, t."user".id AS author FROM aposts a JOIN tweets t USING (_id)),
about AS (SELECT DISTINCT p.*, e.entity FROM (SELECT id, unnest({mention_tokens_sql('text')}) AS token FROM p) k JOIN p USING (id)
          JOIN watch_entities e ON e.kind = 'party' AND len(list_filter(e.aliases, lambda a: contains(k.token, a))) > 0),
tags AS (SELECT day, entity, hashtag, count(*) AS n FROM (SELECT day, entity, unnest({hashtags_sql('text')}) AS hashtag FROM about) GROUP BY ALL),
texts AS (SELECT day, entity, text, count(*) AS n FROM about GROUP BY ALL)
SELECT day, entity, count(*)::BIGINT AS posts, count(DISTINCT author)::BIGINT AS accounts,
       (count(DISTINCT author) FILTER (WHERE NOT EXISTS (SELECT 1 FROM about b WHERE b.entity = a.entity AND b.author = a.author AND b.day < a.day)))::BIGINT AS new_accounts,
       (SELECT hashtag FROM tags t WHERE t.day = a.day AND t.entity = a.entity ORDER BY n DESC, hashtag LIMIT 1) AS top_hashtag,
       (SELECT text FROM texts t WHERE t.day = a.day AND t.entity = a.entity ORDER BY n DESC, text LIMIT 1) AS top_text
FROM about a GROUP BY day, entity"""
