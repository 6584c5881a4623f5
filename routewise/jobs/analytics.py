"""Dashboard, OLAP and report jobs over the usage star built from the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.jobs.common import star_from_tables
from routewise.operators import olap
from routewise.operators.activity import site_stats
from routewise.operators.reach import route_reach as olap_reach
from routewise.operators.warehouse import facts_with_natural_keys
from routewise.session import scratch_path
from routewise.sources.tables import read_table


def star_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts with their calendar and route attributes."""
    return olap.filter_usage(star_from_tables(spark, base_dir))


def filter_usage(spark: SparkSession, base_dir: str, from_date="2025-01-01", to_date="2025-03-31",
                 month=2, route_id=None, destination=None, year=None, day=None) -> DataFrame:
    """Joined facts filtered by route, destination, date parts and an inclusive date range."""
    return olap.filter_usage(star_from_tables(spark, base_dir), route_id=route_id, destination=destination,
                             year=year, month=month, day=day, from_date=from_date, to_date=to_date)


def search_summary(spark: SparkSession, base_dir: str, as_of="2026-06-30") -> DataFrame:
    """Searches in total, on the as-of day and in its month."""
    return olap.search_summary(star_from_tables(spark, base_dir), as_of)


def most_searched(spark: SparkSession, base_dir: str, limit=10) -> DataFrame:
    """Top routes by total searches."""
    return olap.most_searched(star_from_tables(spark, base_dir), limit)


def most_saved(spark: SparkSession, base_dir: str, limit=10) -> DataFrame:
    """Top routes by total saves."""
    return olap.most_saved(star_from_tables(spark, base_dir), limit)


def top_destinations(spark: SparkSession, base_dir: str, limit=10) -> DataFrame:
    """Top destinations by searches, spellings merged."""
    return olap.top_destinations(star_from_tables(spark, base_dir), limit)


def search_trend(spark: SparkSession, base_dir: str, as_of="2026-06-30", days=30) -> DataFrame:
    """Daily searches from ``days`` before ``as_of`` on."""
    return olap.search_trend(star_from_tables(spark, base_dir), as_of, days)


def usage_rollup(spark: SparkSession, base_dir: str, route_id=None, destination=None) -> DataFrame:
    """Roll-up of searches and saves by year, month and day."""
    return olap.usage_rollup(star_from_tables(spark, base_dir), route_id, destination)


def drilldown_months(spark: SparkSession, base_dir: str, year=2025, destination=None) -> DataFrame:
    """Totals per month of one year."""
    return olap.drilldown_months(star_from_tables(spark, base_dir), year, destination)


def drilldown_days(spark: SparkSession, base_dir: str, year=2025, month=6, destination=None) -> DataFrame:
    """Totals per day of one month."""
    return olap.drilldown_days(star_from_tables(spark, base_dir), year, month, destination)


def drilldown_routes(spark: SparkSession, base_dir: str, year=2025, month=6, day=15,
                     destination=None) -> DataFrame:
    """Totals per route on one date."""
    return olap.drilldown_routes(star_from_tables(spark, base_dir), year, month, day, destination)


def drilldown(spark: SparkSession, base_dir: str, year=None, month=None, day=15, destination=None) -> DataFrame:
    """The admin drill-down: granularity by the finest date part given."""
    return olap.drilldown(star_from_tables(spark, base_dir), year, month, day, destination)


def route_usage_report(spark: SparkSession, base_dir: str, from_date=None, to_date=None, route_id=None,
                       destination=None, limit=1000) -> DataFrame:
    """Searches and saves per route and day, latest first."""
    return olap.route_usage_report(star_from_tables(spark, base_dir), from_date, to_date, route_id,
                                   destination, limit)


def printed_report(spark: SparkSession, base_dir: str, from_date=None, to_date=None, route_id=None,
                   destination=None, max_rows=None) -> DataFrame:
    """The route usage report with row numbers and the total that a shortened print leaves out."""
    return olap.printed_report(star_from_tables(spark, base_dir), from_date, to_date, route_id, destination, max_rows)


def route_popularity(spark: SparkSession, base_dir: str, destination=None, limit=100) -> DataFrame:
    """Per-route totals with a competition rank by searches."""
    return olap.route_popularity(star_from_tables(spark, base_dir), destination, limit)


def refresh_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts of a full refresh with natural keys (not written)."""
    return facts_with_natural_keys(star_from_tables(spark, base_dir))


def usage_slice(spark: SparkSession, base_dir: str, destination=None, limit=200) -> DataFrame:
    """Latest facts of one destination (by default the busiest one)."""
    star = star_from_tables(spark, base_dir)
    return olap.usage_slice(star, destination if destination else olap.busiest_destination(star), limit)


def usage_dice(spark: SparkSession, base_dir: str, destination=None, month=None) -> DataFrame:
    """Totals per route, year and month, optionally for one destination and one month of every year."""
    return olap.usage_dice(star_from_tables(spark, base_dir), destination, month)


def approx_route_reach(spark: SparkSession, base_dir: str, precision: int = 14) -> DataFrame:
    """Approximate distinct signed-in searchers per route and month (HyperLogLog)."""
    return olap_reach(read_table(spark, base_dir, "search_history"), precision)


def _panel(name: str, df: DataFrame, order: list) -> DataFrame:
    w = Window.orderBy(*order) if order else Window.orderBy(F.lit(1))
    # Each panel is a top-k or one-row result, so numbering it in one task is bounded.
    return df.select(F.lit(name).alias("panel"), F.row_number().over(w).cast("int").alias("position"),
                     F.to_json(F.struct(*df.columns)).alias("payload"))


def dashboard_refresh(spark: SparkSession, base_dir: str, as_of="2026-06-30", out_dir: str | None = None) -> DataFrame:
    """Every admin dashboard panel from one star: summary, top routes, destinations, saves, trend, stats.

    The star is read once; each panel is written under ``out_dir`` and the
    panels are returned together as (panel, position, payload JSON).
    """
    star = star_from_tables(spark, base_dir)
    users, comments, routes = (read_table(spark, base_dir, t) for t in ("users", "comments", "routes"))
    panels = {
        "summary": (olap.search_summary(star, as_of), []),
        "most_searched": (olap.most_searched(star), [F.desc("total_searches"), "route_id"]),
        "top_destinations": (olap.top_destinations(star), [F.desc("total_searches"), "destination"]),
        "most_saved": (olap.most_saved(star), [F.desc("total_saves"), "route_id"]),
        "trend": (olap.search_trend(star, as_of), ["full_date"]),
        "site_stats": (site_stats(users, comments, routes), []),
    }
    out = out_dir or scratch_path(spark, "dashboard")
    frames = []
    for name, (df, order) in panels.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        frames.append(_panel(name, spark.read.parquet(f"{out}/{name}"), order))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
