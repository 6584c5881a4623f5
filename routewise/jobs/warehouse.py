"""Warehouse jobs: extracts, buckets, dimensions, facts, the published refresh and its audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewise.operators import warehouse as W
from routewise.plans import refresh
from routewise.plans.warehouse_cache import input_state, warehouse_root
from routewise.session import materialize, scratch_path
from routewise.sources.tables import read_table


def _logs(spark, base_dir):
    return (read_table(spark, base_dir, "search_history"), read_table(spark, base_dir, "saved_routes"),
            read_table(spark, base_dir, "users"))


def extract_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every search once with its UTC date and the user's role."""
    h, _, u = _logs(spark, base_dir)
    return W.extract_searches(h, u)


def extract_saves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every save with its UTC date and the user's role."""
    _, s, u = _logs(spark, base_dir)
    return W.extract_saves(s, u)


def usage_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily buckets per exact route id and user."""
    return W.usage_buckets(*_logs(spark, base_dir))


def dim_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route dimension built from activity."""
    h, s, _ = _logs(spark, base_dir)
    acts = W.activity(h, s)
    return W.dim_route(W.route_groups(materialize(W.bucket_counts(acts))).groups, acts)


def dim_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """User dimension built from activity."""
    h, s, u = _logs(spark, base_dir)
    return W.dim_user(materialize(W.activity(h, s).select("user_id").distinct()), u)


def fact_route_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts with surrogate keys and the natural keys they stand for."""
    h, s, u = _logs(spark, base_dir)
    star = W.build_star(spark, h, s, u)
    f = star.facts.join(star.dim_route.select("route_key", "route_id"), "route_key")
    return f.select("date_key", "route_key", "route_id", "user_key", "user_id", "search_count", "save_count",
                    "average_rating")


def refresh_warehouse(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Full refresh published as a snapshot; returns its facts with natural keys.

    By default it refreshes the lasting warehouse of these tables, which the
    analytics jobs read.
    """
    root = root or warehouse_root(spark, base_dir)
    result = refresh.refresh_warehouse(spark, *_logs(spark, base_dir), root=root, source=input_state(spark, base_dir))
    if not result.success:
        raise RuntimeError(f"warehouse refresh failed: {result.error}")
    return refresh.published_facts(spark, root, result.version)


def warehouse_status(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Whether a warehouse, by default the lasting one of these tables, reflects all their activity."""
    history, saves, _ = _logs(spark, base_dir)
    return refresh.freshness(spark, root or warehouse_root(spark, base_dir), history, saves)


def etl_audit(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run record of a first refresh over the tables; the latest record is the status."""
    root = root or scratch_path(spark, "warehouse")
    refresh.refresh_warehouse(spark, *_logs(spark, base_dir), root=root)
    return refresh.status(spark, root)
