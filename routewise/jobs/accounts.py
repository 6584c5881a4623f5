"""Account and activity jobs: profiles, admin lists, comment feeds, saves and recents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators import activity as A
from routewise.sources.tables import read_table


def _t(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles looked up by the emails of queued sign-ups."""
    users, events = _t(spark, base_dir, "users", "account_events")
    return A.user_profiles(users, events.where(F.col("action") == "signup"), by="email")


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admin user list with saved and comment counts."""
    return A.user_activity(*_t(spark, base_dir, "users", "saved_routes", "comments"))


def search_users(spark: SparkSession, base_dir: str, text: str = "Ka") -> DataFrame:
    """Admin user search by name or email text."""
    return A.search_users(user_activity(spark, base_dir), text)


def comments_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moderation feed of comments with author names."""
    return A.comments_feed(*_t(spark, base_dir, "comments", "users"))


def route_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments of the routes users saved (return trips show their canonical route)."""
    comments, users, saves = _t(spark, base_dir, "comments", "users", "saved_routes")
    return A.route_comments(comments, users, saves)


def users_with_saves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user with each saved route."""
    return A.users_with_saves(*_t(spark, base_dir, "users", "saved_routes"))


def is_route_saved(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved flag of every clicked (user, route) pair."""
    return A.is_route_saved(*_t(spark, base_dir, "save_actions", "saved_routes"))


def eligible_actions(spark: SparkSession, base_dir: str, role: str | None = None) -> DataFrame:
    """Save clicks by existing, active users."""
    actions, users = _t(spark, base_dir, "save_actions", "users")
    return A.eligible_actions(actions, users, "user_id", role).select("seq", "ts", "action", "user_id", "route_id")


def comments_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment feed nested per route."""
    return A.comments_by_route(comments_feed(spark, base_dir))


def recent_searches(spark: SparkSession, base_dir: str, limit=50) -> DataFrame:
    """Each signed-in user's latest searches."""
    return A.recent_searches(read_table(spark, base_dir, "search_history"), limit)


def recent_saves(spark: SparkSession, base_dir: str, limit=50) -> DataFrame:
    """Each user's latest saves."""
    return A.recent_saves(read_table(spark, base_dir, "saved_routes"), limit)


def site_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admin headline counts."""
    return A.site_stats(*_t(spark, base_dir, "users", "comments", "routes"))


def activity_recency(spark: SparkSession, base_dir: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Age label of every search."""
    return A.activity_recency(read_table(spark, base_dir, "search_history"), as_of)


def date_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date, key and display date of every search."""
    return A.date_keys(read_table(spark, base_dir, "search_history"))
