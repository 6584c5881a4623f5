"""Free-text search jobs: scoring, matching, logging and daily health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.keys import max_or_zero, number_rows
from routewise.operators import matching as M
from routewise.plans import snapshots
from routewise.session import materialize, scratch_path
from routewise.sources.tables import read_table


def location_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Similarity of typed texts to catalogue place names (positive scores)."""
    return M.location_scores(read_table(spark, base_dir, "search_requests"), read_table(spark, base_dir, "routes"))


def match_routes(spark: SparkSession, base_dir: str, min_score: float = M.MIN_SCORE) -> DataFrame:
    """Best route and direction per search request."""
    return M.match_routes(read_table(spark, base_dir, "search_requests"), read_table(spark, base_dir, "routes"),
                          min_score)


def match_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily requests, rejected, matched and reversed counts."""
    return M.match_rate_daily(read_table(spark, base_dir, "search_requests"), read_table(spark, base_dir, "routes"))


LOG_COLUMNS = ["id", "user_id", "route_id", "origin", "destination", "searched_at"]


def log_searches(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Add matched requests to the search log and commit it as the next snapshot under ``root``.

    The snapshot also keeps which request each new row came from, so requests
    that an earlier run has logged are skipped and a repeated run adds nothing.
    Returns the log, one row per id.
    """
    history, requests, routes, users = (read_table(spark, base_dir, t) for t in
                                        ("search_history", "search_requests", "routes", "users"))
    root = root or scratch_path(spark, "search-log")
    log = history.select(*LOG_COLUMNS)
    earlier = None
    if snapshots.latest_version(spark, root) is not None:
        earlier = snapshots.read(spark, root, "logged_requests")
        requests = requests.join(earlier.select("request_id"), "request_id", "left_anti")
        log = log.unionByName(earlier.select(*LOG_COLUMNS))
    new = materialize(M.log_rows(M.attach_routes(M.match_requests(requests, routes), routes), users))
    new = materialize(number_rows(new, ["request_id"], "id", start=max_or_zero(log, "id")).select("request_id", *LOG_COLUMNS))
    version = snapshots.publish(spark, root, {
        "search_history": log.distinct().unionByName(new.select(*LOG_COLUMNS)),
        "logged_requests": new if earlier is None else earlier.unionByName(new)})
    return snapshots.read(spark, root, "search_history", version)


def smart_search(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Bulk smart search: answers per request; logs matches and advances live counters.

    The new rows of the search log and the next catalogue are committed as a
    snapshot under ``root``; the answers are returned.
    """
    requests = read_table(spark, base_dir, "search_requests")
    routes = read_table(spark, base_dir, "routes")
    users = read_table(spark, base_dir, "users")
    history = read_table(spark, base_dir, "search_history")
    m = materialize(M.attach_routes(M.match_requests(requests, routes), routes))
    new_log = number_rows(M.log_rows(m, users), ["request_id"], "id", start=max_or_zero(history, "id")).select(*LOG_COLUMNS)
    snapshots.publish(spark, root or scratch_path(spark, "smart-search"),
                      {"new_searches": new_log, "routes": M.bump_counters(routes, M.loggable(m, users))})
    rid = F.when(F.col("reversed"), F.concat("canonical_route_id", F.lit("_rev"))).otherwise(F.col("canonical_route_id"))
    return m.select("request_id", "user_id", rid.alias("route_id"), F.col("origin").alias("from_location"),
                    F.col("destination").alias("to_location"), "score")
