"""Catalogue jobs: listing, lookups, counters, validation and itinerary reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewise.operators import catalog as C
from routewise.operators import catalog_history
from routewise.session import scratch_path
from routewise.sources.tables import read_table, scan_search_history as _scan_history


def _routes(spark, base_dir):
    return read_table(spark, base_dir, "routes")


def list_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue by id with parsed tags, steps and a step count."""
    return C.list_routes(_routes(spark, base_dir))


def parse_itineraries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed tags and steps per route with a malformed flag."""
    return C.parse_itineraries(_routes(spark, base_dir))


def itinerary_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per itinerary step."""
    return C.itinerary_steps(_routes(spark, base_dir))


def reverse_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The return trip of every route."""
    return C.reverse_routes(_routes(spark, base_dir))


def transport_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transport modes of every step with family and label."""
    return C.transport_modes(_routes(spark, base_dir))


def map_links(spark: SparkSession, base_dir: str, embed_prefix: str = C.EMBED_PREFIX,
              search_base: str = C.SEARCH_BASE) -> DataFrame:
    """Map link per step."""
    return C.map_links(_routes(spark, base_dir), embed_prefix, search_base)


def route_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposed slug per route."""
    return C.route_slugs(_routes(spark, base_dir))


def canonical_route_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment route ids with the return-trip suffix stripped."""
    return C.canonical_route_ids(read_table(spark, base_dir, "comments"))


def normalize_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed search texts normalised for matching."""
    return C.normalize_locations(read_table(spark, base_dir, "search_requests"))


def routes_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows for the route ids users saved."""
    return C.routes_by_id(_routes(spark, base_dir), read_table(spark, base_dir, "saved_routes"))


def search_routes(spark: SparkSession, base_dir: str, origin: str = "terminal",
                  destination: str = "mall of") -> DataFrame:
    """Plain catalogue search by origin or destination text."""
    return C.search_routes(_routes(spark, base_dir), origin, destination)


def popular_routes(spark: SparkSession, base_dir: str, limit=4) -> DataFrame:
    """Home-page popular routes by the live counter."""
    return C.popular_routes(_routes(spark, base_dir), limit)


def route_leaderboard(spark: SparkSession, base_dir: str, limit=10) -> DataFrame:
    """Admin leaderboard by the live counter."""
    return C.route_leaderboard(_routes(spark, base_dir), limit)


def locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct place names of the catalogue."""
    return C.locations(_routes(spark, base_dir))


def validate_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted/rejected verdict per catalogue row; rejected rows are written with their reason."""
    routes = _routes(spark, base_dir)
    verdict = C.validate_rows(routes)
    out = out_dir or scratch_path(spark, "validate_rows")
    (routes.join(verdict.where("NOT accepted"), "id").write.mode("overwrite").parquet(f"{out}/rejected"))
    return verdict


def catalog_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed load, validation, quarantine and publication of the catalogue."""
    accepted, rejected = C.ingest_split(_routes(spark, base_dir))
    out = out_dir or scratch_path(spark, "catalog_ingest")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    accepted.write.mode("overwrite").parquet(f"{out}/routes")
    return spark.read.parquet(f"{out}/routes")


def route_search_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live counters advanced by the logged searches."""
    return C.route_search_counts(_routes(spark, base_dir), read_table(spark, base_dir, "search_history"))


def clean_route_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admin-typed route fields cleaned."""
    return C.clean_route_fields(read_table(spark, base_dir, "route_edits"))


def assemble_itineraries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admin form steps assembled into itineraries."""
    return C.assemble_itineraries(read_table(spark, base_dir, "route_edits"))


def scan_search_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed full scan of the search log: every stored row, copies included."""
    return _scan_history(spark, base_dir)


def routes_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged search with its route as the catalogue had it at that time."""
    return catalog_history.routes_as_of(*(read_table(spark, base_dir, t) for t in ("search_history", "routes", "route_edits")))


def hidden_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes that an earlier route with the same ends keeps out of every search result."""
    return C.hidden_routes(_routes(spark, base_dir))
