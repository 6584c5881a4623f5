"""Reference SQL (DuckDB dialect) for the account and activity jobs; see ``analytics_sql``."""

USER_ACTIVITY_SQL = """
WITH sc AS (SELECT user_id, count(DISTINCT id) AS n FROM saved_routes GROUP BY user_id),
cc AS (SELECT user_id, count(DISTINCT id) AS n FROM comments GROUP BY user_id)
SELECT u.id, u.name, u.email, u.role, u.status, u.created_at,
       CAST(coalesce(sc.n, 0) AS BIGINT) AS saved_count, CAST(coalesce(cc.n, 0) AS BIGINT) AS comment_count
FROM users u LEFT JOIN sc ON sc.user_id = u.id LEFT JOIN cc ON cc.user_id = u.id
WHERE coalesce(u.role, 'user') <> 'admin'
ORDER BY u.created_at DESC, u.id DESC
"""

SEARCH_USERS_SQL = """
SELECT * FROM (""" + USER_ACTIVITY_SQL + """) a
WHERE contains(lower(name), 'ka') OR contains(lower(email), 'ka')
"""

COMMENTS_FEED_SQL = """
SELECT c.id, c.route_id, c.comment, c.created_at, u.name AS user_name, c.user_id
FROM comments c JOIN users u ON u.id = c.user_id
ORDER BY c.created_at DESC, c.id DESC
"""

ROUTE_COMMENTS_SQL = """
WITH req AS (SELECT DISTINCT regexp_replace(route_id, '_rev$', '') AS requested_id FROM saved_routes
             WHERE route_id IS NOT NULL)
SELECT r.requested_id, c.id, c.route_id, c.comment, c.created_at, u.name AS user_name, c.user_id
FROM req r JOIN comments c ON lower(rtrim(c.route_id)) = lower(rtrim(r.requested_id))
JOIN users u ON u.id = c.user_id
"""

USERS_WITH_SAVES_SQL = """
SELECT u.id AS user_id, u.name, u.email, s.id AS save_id, s.route_id, s.saved_at
FROM users u LEFT JOIN saved_routes s ON s.user_id = u.id
"""

IS_ROUTE_SAVED_SQL = """
WITH p AS (SELECT DISTINCT user_id, route_id FROM save_actions)
SELECT p.user_id, p.route_id,
       EXISTS (SELECT 1 FROM saved_routes s WHERE s.user_id = p.user_id
               AND lower(rtrim(s.route_id)) = lower(rtrim(p.route_id))) AS saved
FROM p
"""

ELIGIBLE_ACTIONS_SQL = """
SELECT a.seq, a.ts, a.action, a.user_id, a.route_id FROM save_actions a
WHERE a.user_id IN (SELECT id FROM users WHERE coalesce(status, 'active') = 'active')
"""

USER_PROFILES_SQL = """
SELECT id, name, email, role, status, created_at FROM users
WHERE lower(rtrim(email)) IN (SELECT lower(rtrim(email)) FROM account_events
                              WHERE action = 'signup' AND email IS NOT NULL)
"""

RECENT_SEARCHES_SQL = """
WITH s AS (SELECT DISTINCT * FROM search_history WHERE user_id IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY searched_at DESC, id DESC) AS INTEGER)
             AS rank FROM s)
SELECT user_id, rank, id, route_id, origin, destination, searched_at FROM r WHERE rank <= 50
"""

RECENT_SAVES_SQL = """
WITH r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY saved_at DESC, id DESC) AS INTEGER)
             AS rank FROM saved_routes)
SELECT user_id, rank, id, route_id, from_location, to_location, saved_at FROM r WHERE rank <= 50
"""

SITE_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_users,
       CAST(count(*) FILTER (WHERE coalesce(status, 'active') = 'active') AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE coalesce(status, 'active') = 'restricted') AS BIGINT) AS restricted_users,
       (SELECT CAST(count(*) AS BIGINT) FROM comments) AS comments,
       (SELECT CAST(count(*) AS BIGINT) FROM routes) AS routes
FROM users WHERE coalesce(role, 'user') <> 'admin'
"""

ACTIVITY_RECENCY_SQL = """
WITH s AS (SELECT DISTINCT id, searched_at FROM search_history),
m AS (SELECT id, CAST(floor((epoch_ms(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_ms(searched_at)) / 60000)
                      AS BIGINT) AS minutes FROM s)
SELECT id, CASE WHEN minutes < 1 THEN 'just now'
                WHEN minutes < 60 THEN CAST(minutes AS VARCHAR) || 'm ago'
                WHEN minutes // 60 < 24 THEN CAST(minutes // 60 AS VARCHAR) || 'h ago'
                ELSE CAST((minutes // 60) // 24 AS VARCHAR) || 'd ago' END AS recency
FROM m
"""

EXTRACT_SEARCHES_SQL = """
SELECT s.id, s.user_id, s.route_id, s.origin, s.destination, s.searched_at,
       CAST(timezone('UTC', s.searched_at) AS DATE) AS search_date, u.role
FROM (SELECT DISTINCT * FROM search_history) s LEFT JOIN users u ON u.id = s.user_id
"""

EXTRACT_SAVES_SQL = """
SELECT s.id, s.user_id, s.route_id, s.from_location AS origin, s.to_location AS destination, s.saved_at,
       CAST(timezone('UTC', s.saved_at) AS DATE) AS save_date, u.role
FROM saved_routes s LEFT JOIN users u ON u.id = s.user_id
"""

DELETE_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT * FROM search_history)
SELECT * FROM h
WHERE user_id IS NULL OR NOT (
  EXISTS (SELECT 1 FROM history_deletes d WHERE d.search_id IS NULL AND d.actor_id = h.user_id)
  OR EXISTS (SELECT 1 FROM history_deletes d WHERE d.search_id = h.id AND d.actor_id = h.user_id))
"""

REMOVE_SAVES_SQL = """
WITH un AS (
  SELECT a.user_id, lower(rtrim(a.route_id)) AS k FROM save_actions a JOIN users u ON u.id = a.user_id
  WHERE a.action = 'unsave' AND coalesce(u.status, 'active') = 'active')
SELECT * FROM saved_routes s
WHERE NOT EXISTS (SELECT 1 FROM un WHERE un.user_id = s.user_id AND un.k = lower(rtrim(s.route_id)))
"""

DELETE_COMMENTS_SQL = """
WITH ok AS (
  SELECT c.id FROM comment_actions a JOIN comments c ON c.id = a.comment_id
  JOIN users u ON u.id = a.actor_id
  WHERE a.action = 'delete' AND (c.user_id = a.actor_id OR coalesce(u.role, 'user') = 'admin'))
SELECT * FROM comments WHERE id NOT IN (SELECT id FROM ok)
"""
