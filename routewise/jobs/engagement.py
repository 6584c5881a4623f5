"""Jobs on how people use the catalogue: retention, conversion, missing routes and unmet demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewise.operators import demand, reach, suggestions
from routewise.operators import engagement as E
from routewise.session import scratch_path
from routewise.sources.tables import read_table


def _tables(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sign-up cohorts and the share still active in every later month."""
    return E.user_retention(*_tables(spark, base_dir, "users", "search_history", "saved_routes", "comments"))


def search_to_save(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often users who searched for a route went on to save it."""
    return E.search_to_save(*_tables(spark, base_dir, "search_history", "saved_routes"))


def dangling_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes that saves, comments and searches refer to although the catalogue no longer has them."""
    return E.dangling_routes(*_tables(spark, base_dir, "routes", "search_history", "saved_routes", "comments"))


def unserved_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed origin-destination pairs that no route answers at both ends."""
    return E.unserved_demand(*_tables(spark, base_dir, "search_requests", "routes"))


def demand_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a route was searched far more or far less than usual for that weekday."""
    return demand.demand_anomalies(*_tables(spark, base_dir, "search_history"))


def retry_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per destination, how many searches led to a save, to another search, or to neither."""
    return demand.retry_funnel(*_tables(spark, base_dir, "search_history", "saved_routes"))


def route_loyalty(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Per route and month, how many of its users come back in the next month.

    The log is added to the summaries at ``path``, which answer the question from then on.
    """
    path = path or scratch_path(spark, "route-visitors")
    reach.add_visitors(*_tables(spark, base_dir, "search_history"), path)
    return reach.route_loyalty(spark.read.parquet(path))


def place_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue places probably meant by typed places that match none."""
    return suggestions.place_suggestions(*_tables(spark, base_dir, "search_requests", "routes"))


def related_routes(spark: SparkSession, base_dir: str, limit: int = 10, min_users: int = 2) -> DataFrame:
    """For each route, the routes most often saved by the same users."""
    return suggestions.related_routes(*_tables(spark, base_dir, "saved_routes", "routes"), limit, min_users)


def transfer_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quickest trip with one change between places that no single route links."""
    return suggestions.transfer_trips(*_tables(spark, base_dir, "routes"))
