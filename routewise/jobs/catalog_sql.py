"""Reference SQL (DuckDB dialect) for the catalogue jobs; see ``analytics_sql``."""

POPULAR_ROUTES_SQL = """
SELECT id, route_id, from_location, to_location, search_count FROM routes
ORDER BY search_count DESC, id LIMIT 4
"""

ROUTE_LEADERBOARD_SQL = """
WITH top AS (SELECT * FROM routes ORDER BY search_count DESC, id LIMIT 10),
lead AS (SELECT greatest(max(search_count), 1) AS leader FROM top)
SELECT CAST(row_number() OVER (ORDER BY search_count DESC, id) AS INTEGER) AS position, route_id,
       from_location, to_location, search_count,
       CAST(greatest(round(search_count * 100.0 / leader), 4) AS INTEGER) AS percent
FROM top, lead ORDER BY position
"""

LOCATIONS_SQL = """
WITH names AS (SELECT from_location AS n FROM routes UNION ALL SELECT to_location FROM routes)
SELECT min(n) AS location FROM names GROUP BY lower(strip_accents(rtrim(n))) ORDER BY location
"""

ROUTE_SLUGS_SQL = """
WITH s AS (
  SELECT id, route_id,
         regexp_replace(regexp_replace(lower(from_location || '_' || to_location), '[^a-z0-9_]+', '-', 'g'),
                        '^-+|-+$', '', 'g') AS slug
  FROM routes)
SELECT id, route_id, slug, slug = route_id AS matches FROM s
"""

CANONICAL_ROUTE_IDS_SQL = """
SELECT id, route_id, regexp_replace(route_id, '_rev$', '') AS canonical_route_id FROM comments
"""

ROUTES_BY_ID_SQL = """
SELECT * FROM routes r
WHERE lower(strip_accents(rtrim(r.route_id))) IN (
  SELECT lower(strip_accents(rtrim(route_id))) FROM saved_routes WHERE route_id IS NOT NULL)
"""

SEARCH_ROUTES_SQL = """
SELECT id, route_id, from_location, to_location FROM routes
WHERE from_location ILIKE '%terminal%' OR to_location ILIKE '%mall of%' ORDER BY id
"""

ROUTE_SEARCH_COUNTS_SQL = """
WITH h AS (SELECT DISTINCT id, route_id FROM search_history WHERE route_id IS NOT NULL AND route_id <> ''),
per AS (SELECT lower(rtrim(route_id)) AS k, count(*) AS n FROM h GROUP BY 1)
SELECT r.id, r.route_id, CAST(r.search_count + coalesce(per.n, 0) AS BIGINT) AS search_count
FROM routes r LEFT JOIN per ON per.k = lower(rtrim(r.route_id))
"""
