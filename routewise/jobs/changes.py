"""Change-queue jobs: each applies one queue to a table and publishes the next snapshot.

When the snapshot root is new, its first version points to the input table, so
the earlier state stays readable next to the one the changes produce without
being copied; the rejected changes are written beside it with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewise.functions import itinerary as it
from routewise.operators import account_merge
from routewise.operators import changes as X
from routewise.plans import snapshots
from routewise.session import scratch_path
from routewise.sources.tables import read_table, table_path


def publish_change(spark: SparkSession, root: str, table_name: str, before: str, applied: X.Applied) -> DataFrame:
    """Publish the next snapshot of ``table_name``, stored at ``before``, and its rejects; return it as read back."""
    snapshots.start_from(spark, root, {table_name: before})
    v = snapshots.publish(spark, root, {table_name: applied.table, "rejected": applied.rejected})
    return snapshots.read(spark, root, table_name, v)


def _run(spark, base_dir, table, queue, op, root, extra=()):
    before = read_table(spark, base_dir, table)
    args = [read_table(spark, base_dir, t) for t in extra]
    applied = op(before, read_table(spark, base_dir, queue), *args)
    return publish_change(spark, root or scratch_path(spark, f"{table}-changes"), table, table_path(base_dir, table), applied)


ROUTE_OUT = ["id", "route_id", "from_location", "to_location", "search_count", "created_at"]


def insert_routes(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Queued route creates added to the catalogue."""
    out = _run(spark, base_dir, "routes", "route_edits", X.insert_routes, root)
    return out.select("id", "route_id", "from_location", "to_location",
                      it.tags_alone("tags").alias("tags"), "search_count", "created_at")


def update_routes(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Queued route updates applied to the catalogue."""
    out = _run(spark, base_dir, "routes", "route_edits", X.update_routes, root)
    return out.select("id", "route_id", "from_location", "to_location", "duration", "fare", "transport_type",
                      "map_embed_url", "search_count", "created_at")


def delete_routes(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Queued route deletes applied to the catalogue."""
    return _run(spark, base_dir, "routes", "route_edits", X.delete_routes, root).select(*ROUTE_OUT)


def catalog_change_merge(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """All queued catalogue edits merged in order into the next catalogue snapshot."""
    return _run(spark, base_dir, "routes", "route_edits", X.merge_catalog, root).select(*ROUTE_OUT)


def register_users(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Queued sign-ups registered as active users."""
    return _run(spark, base_dir, "users", "account_events", X.register_users, root)


def update_users(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Admin edits of names and emails applied."""
    return _run(spark, base_dir, "users", "account_events", X.update_users, root)


def set_user_status(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Admin status changes and toggles applied in order."""
    return _run(spark, base_dir, "users", "account_events", X.set_user_status, root)


def delete_users(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Admin deletes of users with their saves and comments; their searches turn anonymous."""
    t = {n: read_table(spark, base_dir, n) for n in
         ("users", "account_events", "saved_routes", "comments", "search_history")}
    d = X.delete_users(t["users"], t["account_events"], t["saved_routes"], t["comments"], t["search_history"])
    return _publish_accounts(spark, base_dir, root, d).select("id", "name", "email", "role", "status")


def account_change_merge(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """All queued account events applied in order, with what deleted users leave behind."""
    t = {n: read_table(spark, base_dir, n) for n in
         ("users", "account_events", "saved_routes", "comments", "search_history")}
    d = account_merge.merge_accounts(t["users"], t["account_events"], t["saved_routes"], t["comments"], t["search_history"])
    return _publish_accounts(spark, base_dir, root, d)


def _publish_accounts(spark: SparkSession, base_dir: str, root: str | None, d: X.UserDeletion) -> DataFrame:
    root = root or scratch_path(spark, "users-changes")
    snapshots.start_from(spark, root, {n: table_path(base_dir, n) for n in
                                       ("users", "saved_routes", "comments", "search_history")})
    v = snapshots.publish(spark, root, {"users": d.users, "saved_routes": d.saved_routes, "comments": d.comments,
                                        "search_history": d.search_history, "rejected": d.rejected})
    return snapshots.read(spark, root, "users", v)


def add_saves(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Queued saves added."""
    return _run(spark, base_dir, "saved_routes", "save_actions", X.add_saves, root, ("users",))


def remove_saves(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Queued unsaves applied."""
    return _run(spark, base_dir, "saved_routes", "save_actions", X.remove_saves, root, ("users",))


def toggle_saves(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Save-button toggles applied."""
    return _run(spark, base_dir, "saved_routes", "save_actions", X.toggle_saves, root, ("users",))


def add_comments(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Queued comment posts added."""
    return _run(spark, base_dir, "comments", "comment_actions", X.add_comments, root, ("users",))


def delete_comments(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Queued comment deletions applied."""
    return _run(spark, base_dir, "comments", "comment_actions", X.delete_comments, root, ("users",))


def delete_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Search-history removals applied."""
    return _run(spark, base_dir, "search_history", "history_deletes", X.delete_history, root)


