"""Reference SQL (DuckDB dialect) for the analytics jobs.

Each constant states, over the operational tables registered as views
under their own names, what the job of the same name returns.  The test
suite runs them in DuckDB and compares with the Spark result.  Route ids
and destinations fold with lower(strip_accents(rtrim(x))), the DuckDB form
of comparing ignoring case, accents and trailing spaces.
"""

# Facts at (date, folded route, user) with the route's first-row labels.
STAR_FACTS_SQL = """
WITH searches AS (
  SELECT DISTINCT id, user_id, route_id, origin, destination, searched_at FROM search_history),
acts AS (
  SELECT 0 AS src, id, user_id,
         CASE WHEN route_id IS NULL OR route_id = '' THEN origin || '_' || destination ELSE route_id END AS rid,
         origin, destination,
         CAST(strftime(timezone('UTC', searched_at), '%Y%m%d') AS INTEGER) AS date_key
  FROM searches
  UNION ALL
  SELECT 1, id, user_id,
         CASE WHEN route_id IS NULL OR route_id = '' THEN from_location || '_' || to_location ELSE route_id END,
         from_location, to_location,
         CAST(strftime(timezone('UTC', saved_at), '%Y%m%d') AS INTEGER)
  FROM saved_routes),
keyed AS (SELECT *, lower(strip_accents(rtrim(rid))) AS g FROM acts),
labels AS (
  SELECT g, rid AS route_id, origin, destination FROM (
    SELECT *, row_number() OVER (PARTITION BY g ORDER BY src, id) AS rn FROM keyed) WHERE rn = 1),
facts AS (
  SELECT k.date_key, k.g, k.user_id, l.route_id, l.origin, l.destination,
         CAST(count(*) FILTER (WHERE src = 0) AS BIGINT) AS search_count,
         CAST(count(*) FILTER (WHERE src = 1) AS BIGINT) AS save_count
  FROM keyed k JOIN labels l USING (g)
  GROUP BY k.date_key, k.g, k.user_id, l.route_id, l.origin, l.destination),
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
  FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)),
star AS (
  SELECT f.date_key, c.full_date, c.day, c.month, c.quarter, c.year, f.g, f.route_id, f.origin,
         f.destination, f.user_id, f.search_count, f.save_count
  FROM facts f JOIN cal c USING (date_key))
"""

STAR_JOIN_SQL = STAR_FACTS_SQL + """
SELECT date_key, full_date, day, month, quarter, year, route_id, origin, destination, user_id,
       search_count, save_count FROM star
"""

FILTER_USAGE_SQL = STAR_JOIN_SQL + """
WHERE full_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND month = 2
"""

REFRESH_WAREHOUSE_SQL = STAR_FACTS_SQL + """
SELECT f.date_key, f.route_id, f.origin, f.destination, f.user_id,
       CASE WHEN f.user_id IS NULL THEN NULL ELSE coalesce(u.role, 'user') END AS role,
       f.search_count, f.save_count
FROM facts f LEFT JOIN users u ON u.id = f.user_id
"""

SEARCH_SUMMARY_SQL = STAR_FACTS_SQL + """
SELECT CAST(coalesce(sum(search_count), 0) AS BIGINT) AS total_searches,
       CAST(coalesce(sum(search_count) FILTER (WHERE date_key = 20260630), 0) AS BIGINT) AS today_searches,
       CAST(coalesce(sum(search_count) FILTER (WHERE date_key BETWEEN 20260600 AND 20260699), 0) AS BIGINT)
         AS month_searches
FROM facts
"""

MOST_SEARCHED_SQL = STAR_FACTS_SQL + """
SELECT route_id, origin, destination, CAST(sum(search_count) AS BIGINT) AS total_searches
FROM facts GROUP BY g, route_id, origin, destination
ORDER BY total_searches DESC, route_id LIMIT 10
"""

MOST_SAVED_SQL = STAR_FACTS_SQL + """
SELECT route_id, origin, destination, CAST(sum(save_count) AS BIGINT) AS total_saves
FROM facts GROUP BY g, route_id, origin, destination
ORDER BY total_saves DESC, route_id LIMIT 10
"""

TOP_DESTINATIONS_SQL = STAR_FACTS_SQL + """
, per_route AS (
  SELECT destination, lower(strip_accents(rtrim(destination))) AS dg, sum(search_count) AS n
  FROM facts GROUP BY g, destination)
SELECT min(destination) AS destination, CAST(sum(n) AS BIGINT) AS total_searches
FROM per_route GROUP BY dg ORDER BY total_searches DESC, destination LIMIT 10
"""

SEARCH_TREND_SQL = STAR_FACTS_SQL + """
SELECT full_date, CAST(sum(search_count) AS BIGINT) AS searches FROM star
WHERE full_date >= DATE '2026-05-31' GROUP BY full_date ORDER BY full_date
"""

USAGE_ROLLUP_SQL = STAR_FACTS_SQL + """
SELECT year, month, day, CAST(sum(search_count) AS BIGINT) AS total_searches,
       CAST(sum(save_count) AS BIGINT) AS total_saves,
       CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
            ELSE 'grand_total' END AS level
FROM star GROUP BY ROLLUP (year, month, day) HAVING count(*) > 0
"""

DRILLDOWN_MONTHS_SQL = STAR_FACTS_SQL + """
SELECT year, month, CAST(NULL AS INTEGER) AS day, CAST(NULL AS VARCHAR) AS origin,
       CAST(NULL AS VARCHAR) AS destination, CAST(sum(search_count) AS BIGINT) AS total_searches,
       CAST(sum(save_count) AS BIGINT) AS total_saves
FROM star WHERE year = 2025 GROUP BY year, month ORDER BY month
"""

DRILLDOWN_DAYS_SQL = STAR_FACTS_SQL + """
SELECT year, month, day, CAST(NULL AS VARCHAR) AS origin, CAST(NULL AS VARCHAR) AS destination,
       CAST(sum(search_count) AS BIGINT) AS total_searches, CAST(sum(save_count) AS BIGINT) AS total_saves
FROM star WHERE year = 2025 AND month = 6 GROUP BY year, month, day ORDER BY day
"""

DRILLDOWN_ROUTES_SQL = STAR_FACTS_SQL + """
SELECT 2025 AS year, 6 AS month, 15 AS day, origin, destination,
       CAST(sum(search_count) AS BIGINT) AS total_searches, CAST(sum(save_count) AS BIGINT) AS total_saves
FROM star WHERE year = 2025 AND month = 6 AND day = 15
GROUP BY g, origin, destination ORDER BY total_searches DESC
"""

DRILLDOWN_SQL = STAR_FACTS_SQL + """
SELECT 'route' AS level, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month, 15 AS day,
       origin, destination, CAST(sum(search_count) AS BIGINT) AS total_searches,
       CAST(sum(save_count) AS BIGINT) AS total_saves
FROM star WHERE day = 15 GROUP BY g, origin, destination ORDER BY total_searches DESC
"""

ROUTE_USAGE_REPORT_SQL = STAR_FACTS_SQL + """
SELECT route_id, origin, destination, full_date, CAST(sum(search_count) AS BIGINT) AS searches,
       CAST(sum(save_count) AS BIGINT) AS saves
FROM star GROUP BY g, route_id, origin, destination, full_date
ORDER BY full_date DESC, searches DESC, route_id LIMIT 1000
"""

PRINTED_REPORT_SQL = STAR_FACTS_SQL + """
, per AS (
  SELECT route_id, origin, destination, full_date, CAST(sum(search_count) AS BIGINT) AS searches,
         CAST(sum(save_count) AS BIGINT) AS saves
  FROM star GROUP BY g, route_id, origin, destination, full_date)
SELECT row_number() OVER (ORDER BY full_date DESC, searches DESC, route_id) AS row_number, count(*) OVER () AS total_rows, *
FROM per ORDER BY row_number
"""

ROUTE_POPULARITY_SQL = STAR_FACTS_SQL + """
, per AS (
  SELECT route_id, origin, destination, CAST(sum(search_count) AS BIGINT) AS total_searches,
         CAST(sum(save_count) AS BIGINT) AS total_saves
  FROM star GROUP BY g, route_id, origin, destination)
SELECT *, CAST(rank() OVER (ORDER BY total_searches DESC) AS INTEGER) AS popularity_rank
FROM per ORDER BY total_searches DESC, route_id LIMIT 100
"""

USAGE_BUCKETS_SQL = """
WITH searches AS (
  SELECT DISTINCT id, user_id, route_id, origin, destination, searched_at FROM search_history),
acts AS (
  SELECT 0 AS src, id, user_id,
         CASE WHEN route_id IS NULL OR route_id = '' THEN origin || '_' || destination ELSE route_id END AS rid,
         origin, destination, CAST(strftime(timezone('UTC', searched_at), '%Y%m%d') AS INTEGER) AS date_key
  FROM searches
  UNION ALL
  SELECT 1, id, user_id,
         CASE WHEN route_id IS NULL OR route_id = '' THEN from_location || '_' || to_location ELSE route_id END,
         from_location, to_location, CAST(strftime(timezone('UTC', saved_at), '%Y%m%d') AS INTEGER)
  FROM saved_routes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date_key, rid, user_id ORDER BY src, id) AS rn,
         count(*) FILTER (WHERE src = 0) OVER (PARTITION BY date_key, rid, user_id) AS ns,
         count(*) FILTER (WHERE src = 1) OVER (PARTITION BY date_key, rid, user_id) AS nv
  FROM acts)
SELECT r.date_key, r.rid AS route_id, r.user_id, r.origin, r.destination, u.role,
       CAST(r.ns AS BIGINT) AS search_count, CAST(r.nv AS BIGINT) AS save_count
FROM ranked r LEFT JOIN users u ON u.id = r.user_id
WHERE r.rn = 1
"""

# Dimensions and facts without their surrogate keys, whose values are open.
DIM_ROUTE_LABELS_SQL = STAR_FACTS_SQL + """
SELECT route_id, origin, destination FROM labels
"""

DIM_USER_ROLES_SQL = """
WITH seen AS (SELECT user_id FROM search_history WHERE user_id IS NOT NULL
              UNION SELECT user_id FROM saved_routes)
SELECT s.user_id, coalesce(u.role, 'user') AS role FROM seen s LEFT JOIN users u ON u.id = s.user_id
"""
