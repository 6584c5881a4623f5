"""Reference SQL (DuckDB) of the engagement jobs."""

USER_RETENTION_SQL = """
WITH u AS (SELECT id, date_trunc('month', timezone('UTC', created_at)) AS m FROM users),
acts AS (
  SELECT user_id, searched_at AS ts FROM search_history UNION ALL
  SELECT user_id, saved_at FROM saved_routes UNION ALL
  SELECT user_id, created_at FROM comments),
months AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', ts)) AS m FROM acts),
sizes AS (SELECT m, count(*) AS cohort_size FROM u GROUP BY m)
SELECT strftime(u.m, '%Y-%m') AS cohort, CAST(date_diff('month', u.m, months.m) AS INT) AS months_after, max(cohort_size) AS cohort_size,
       count(*) AS active_users, count(*) / max(cohort_size) AS retention
FROM months JOIN u ON u.id = months.user_id JOIN sizes ON sizes.m = u.m
WHERE months.m >= u.m GROUP BY u.m, months.m
"""

SEARCH_TO_SAVE_SQL = """
WITH h AS (
  SELECT user_id, regexp_replace(route_id, '_rev$', '') AS r, searched_at FROM search_history
  WHERE user_id IS NOT NULL AND route_id != ''),
s AS (
  SELECT user_id, strip_accents(lower(rtrim(regexp_replace(route_id, '_rev$', ''), ' '))) AS k, max(saved_at) AS saved
  FROM saved_routes GROUP BY ALL),
p AS (SELECT strip_accents(lower(rtrim(r, ' '))) AS k, user_id, min(r) AS r, min(searched_at) AS first FROM h GROUP BY ALL)
SELECT min(r) AS route_id, count(*) AS searchers, count(*) FILTER (saved >= first) AS savers,
       count(*) FILTER (saved >= first) / count(*) AS conversion
FROM p LEFT JOIN s USING (k, user_id) GROUP BY k
"""

DANGLING_ROUTES_SQL = """
WITH refs AS (
  SELECT 'save' AS kind, route_id, user_id, saved_at AS used FROM saved_routes UNION ALL
  SELECT 'comment', route_id, user_id, created_at FROM comments UNION ALL
  SELECT 'search', route_id, user_id, searched_at FROM (SELECT DISTINCT * FROM search_history)),
named AS (SELECT *, regexp_replace(route_id, '_rev$', '') AS r FROM refs WHERE route_id != ''),
keyed AS (SELECT *, strip_accents(lower(rtrim(r, ' '))) AS k FROM named)
SELECT min(r) AS route_id, count(*) FILTER (kind = 'save') AS saves, count(*) FILTER (kind = 'comment') AS comments,
       count(*) FILTER (kind = 'search') AS searches, count(DISTINCT user_id) AS users, max(used) AS last_used
FROM keyed WHERE k NOT IN (SELECT strip_accents(lower(rtrim(route_id, ' '))) FROM routes) GROUP BY k
"""

DEMAND_ANOMALIES_SQL = """
WITH s AS (
  SELECT DISTINCT id, route_id, CAST(timezone('UTC', searched_at) AS DATE) AS d, strip_accents(lower(rtrim(route_id, ' '))) AS k
  FROM search_history WHERE route_id != '' AND year(timezone('UTC', searched_at)) BETWEEN 2020 AND 2030),
r AS (SELECT k, min(route_id) AS route_id, min(d) AS since FROM s GROUP BY k),
c AS (SELECT k, d, count(*) AS n FROM s GROUP BY k, d),
days AS (
  SELECT k, route_id, CAST(unnest(generate_series(CAST(since AS TIMESTAMP), CAST((SELECT max(d) FROM s) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM r),
filled AS (
  SELECT days.*, coalesce(n, 0) AS n, isodow(d) AS w FROM days LEFT JOIN c USING (k, d)),
judged AS (
  SELECT route_id, d, n, avg(n) OVER past AS expected, count(*) OVER past AS weeks FROM filled
  WINDOW past AS (PARTITION BY k, w ORDER BY d ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT route_id, d AS search_date, n AS searches, expected, (n - expected) / sqrt(expected + 1) AS deviation
FROM judged WHERE weeks = 8 AND abs((n - expected) / sqrt(expected + 1)) > 3
"""

RETRY_FUNNEL_SQL = """
WITH acts AS (
  SELECT DISTINCT 0 AS kind, id, user_id, destination AS place, searched_at AS ts FROM search_history WHERE user_id IS NOT NULL
  UNION ALL SELECT 1, id, user_id, to_location, saved_at FROM saved_routes),
keyed AS (SELECT *, strip_accents(lower(rtrim(place, ' '))) AS k FROM acts),
nexts AS (
  SELECT *, lead(kind) OVER line AS next_kind, lead(ts) OVER line AS next_ts FROM keyed
  WINDOW line AS (PARTITION BY user_id, k ORDER BY ts, kind, id)),
found AS (SELECT *, CASE WHEN next_ts <= ts + INTERVAL 24 HOUR THEN next_kind END AS outcome FROM nexts WHERE kind = 0)
SELECT min(place) AS destination, count(*) AS searches, count(*) FILTER (outcome = 1) AS saved, count(*) FILTER (outcome = 0) AS retried,
       count(*) FILTER (outcome IS NULL) AS ended, count(*) FILTER (outcome = 0) / count(*) AS retry_rate
FROM found GROUP BY k
"""

SEARCH_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT id, user_id, route_id, searched_at FROM search_history WHERE user_id IS NOT NULL),
marked AS (
  SELECT *, coalesce(searched_at - lag(searched_at) OVER (PARTITION BY user_id ORDER BY searched_at) >= INTERVAL 30 MINUTE, TRUE) AS fresh FROM s),
numbered AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY user_id ORDER BY searched_at, fresh DESC, id ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(searched_at) AS started_at, max(searched_at) AS ended_at, count(*) AS searches,
       count(DISTINCT route_id) FILTER (route_id != '') AS routes
FROM numbered GROUP BY user_id, visit
"""

# DuckDB counts edits in bytes, so the no-break space becomes an underscore, which no normalised text holds.
PLACE_SUGGESTIONS_SQL = r"""
WITH norm AS (
  SELECT x, regexp_replace(regexp_replace(lower(x), '[^a-z0-9\t\n\x0B\f\r\p{Z}\x{FEFF}]', '', 'g'),
                           '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS n
  FROM (SELECT from_text AS x FROM search_requests UNION SELECT to_text FROM search_requests
        UNION SELECT from_location FROM routes UNION SELECT to_location FROM routes)),
places AS (
  SELECT n AS t, min(x) AS place FROM norm
  WHERE n != '' AND x IN (SELECT from_location FROM routes UNION SELECT to_location FROM routes) GROUP BY n),
typed AS (
  SELECT n AS typed, count(DISTINCT request_id) AS requests
  FROM (SELECT request_id, from_text AS x FROM search_requests UNION SELECT request_id, to_text FROM search_requests) JOIN norm USING (x)
  WHERE n != '' GROUP BY n)
SELECT typed, place, levenshtein(replace(typed, chr(160), '_'), replace(t, chr(160), '_')) AS distance, requests FROM typed, places
WHERE distance <= 2
  AND NOT EXISTS (SELECT 1 FROM places p WHERE contains(p.t, typed) OR contains(typed, p.t))
"""

RELATED_ROUTES_SQL = """
WITH known AS (SELECT strip_accents(lower(rtrim(route_id, ' '))) AS k, min(route_id) AS route FROM routes GROUP BY k),
s AS (
  SELECT DISTINCT user_id, route
  FROM saved_routes JOIN known ON k = strip_accents(lower(rtrim(regexp_replace(saved_routes.route_id, '_rev$', ''), ' ')))),
n AS (SELECT route, count(*) AS savers FROM s GROUP BY route),
pairs AS (
  SELECT a.route AS route_id, b.route AS related_route_id, count(*) AS common_users
  FROM s a JOIN s b ON a.user_id = b.user_id AND a.route != b.route GROUP BY ALL HAVING count(*) >= 2),
rated AS (
  SELECT pairs.*, common_users / (x.savers + y.savers - common_users) AS similarity
  FROM pairs JOIN n x ON x.route = route_id JOIN n y ON y.route = related_route_id)
SELECT route_id, related_route_id,
       row_number() OVER (PARTITION BY route_id ORDER BY similarity DESC, common_users DESC, related_route_id) AS position, common_users, similarity
FROM rated QUALIFY position <= 10
"""

TRANSFER_TRIPS_SQL = r"""
WITH names AS (
  SELECT strip_accents(lower(rtrim(x, ' '))) AS k, min(x) AS place
  FROM (SELECT from_location AS x FROM routes UNION SELECT to_location FROM routes) GROUP BY k),
timed AS (SELECT *, regexp_extract(lower(duration), '[^-–]*$') AS upper_end FROM routes),
one_way AS (
  SELECT id, route_id, f.place AS a, t.place AS b,
         CASE WHEN regexp_matches(upper_end, '[0-9]+ *[hm]')
              THEN coalesce(TRY_CAST(regexp_extract(upper_end, '([0-9]+) *h', 1) AS INT), 0) * 60
                   + coalesce(TRY_CAST(regexp_extract(upper_end, '([0-9]+) *m', 1) AS INT), 0) END AS minutes
  FROM timed JOIN names f ON f.k = strip_accents(lower(rtrim(from_location, ' ')))
             JOIN names t ON t.k = strip_accents(lower(rtrim(to_location, ' ')))),
legs AS (SELECT id, route_id, a, b, minutes FROM one_way UNION ALL SELECT id, route_id, b, a, minutes FROM one_way)
SELECT x.a AS origin, y.b AS destination, x.b AS change_at, x.route_id AS first_route_id, y.route_id AS second_route_id,
       x.minutes + y.minutes AS minutes
FROM legs x JOIN legs y ON x.b = y.a
WHERE x.a < y.b AND x.a != x.b AND y.a != y.b AND x.minutes IS NOT NULL AND y.minutes IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM legs WHERE legs.a = x.a AND legs.b = y.b)
QUALIFY row_number() OVER (PARTITION BY x.a, y.b ORDER BY x.minutes + y.minutes, x.id, y.id) = 1
"""
