"""Accounts and their activity: profiles, admin lists, comment feeds, saves, recents.

Counts per user are aggregated per child table *before* joining, so a user's
saves and comments never multiply each other.  Per-user recents use
``row_number`` partitioned by user, which Spark plans as a per-group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.dates import date_key, display_date, recency_label, utc_date
from routewise.functions.text import canonical_route_id, ci_key, contains_ci
from routewise.operators.olap import take_limit

PROFILE_COLUMNS = ["id", "name", "email", "role", "status", "created_at"]


def role_of(c="role"):
    """Stored role, NULL read as 'user'."""
    return F.coalesce(F.col(c), F.lit("user"))


def status_of(c="status"):
    """Stored status, NULL read as 'active'."""
    return F.coalesce(F.col(c), F.lit("active"))


def user_profiles(users: DataFrame, keys: DataFrame, by: str = "email") -> DataFrame:
    """Profiles (no credentials) of users whose id or email matches a key.

    Emails compare ignoring case and trailing spaces.
    """
    if by == "id":
        k = keys.select(F.col("id").alias("_k")).distinct()
        return users.join(k, users["id"] == k["_k"], "left_semi").select(*PROFILE_COLUMNS)
    k = keys.select(ci_key("email").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return users.join(k, ci_key(users["email"]) == k["_k"], "left_semi").select(*PROFILE_COLUMNS)


def user_activity(users: DataFrame, saves: DataFrame, comments: DataFrame) -> DataFrame:
    """Non-admin users with distinct saved and comment counts, newest accounts first."""
    sc = saves.groupBy("user_id").agg(F.count_distinct("id").alias("saved_count"))
    cc = comments.groupBy("user_id").agg(F.count_distinct("id").alias("comment_count"))
    u = users.where(role_of() != "admin").select("id", "name", "email", "role", "status", "created_at")
    j = (u.join(sc, u["id"] == sc["user_id"], "left").drop("user_id")
         .join(cc, u["id"] == cc["user_id"], "left").drop("user_id"))
    return (j.select("id", "name", "email", "role", "status", "created_at",
                     F.coalesce("saved_count", F.lit(0)).cast("bigint").alias("saved_count"),
                     F.coalesce("comment_count", F.lit(0)).cast("bigint").alias("comment_count"))
            .orderBy(F.desc("created_at"), F.desc("id")))


def search_users(user_list: DataFrame, text: str) -> DataFrame:
    """Rows of the user list whose name or email contains ``text``, ignoring case; literal text."""
    if not text:
        return user_list
    return user_list.where(contains_ci("name", text) | contains_ci("email", text))


def comments_feed(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Comments of existing authors with the author's name, newest first."""
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    return (comments.join(u, "user_id")
            .select("id", "route_id", "comment", "created_at", "user_name", "user_id")
            .orderBy(F.desc("created_at"), F.desc("id")))


def route_comments(comments: DataFrame, users: DataFrame, requested: DataFrame,
                   id_col: str = "route_id") -> DataFrame:
    """Comments for requested route ids (return-trip suffix stripped first).

    Stored ids compare ignoring case and trailing spaces.
    """
    req = (requested.select(canonical_route_id(id_col).alias("requested_id"))
           .where(F.col("requested_id").isNotNull()).distinct()
           .withColumn("_k", ci_key("requested_id")))
    feed = comments_feed(comments, users).withColumn("_k", ci_key("route_id"))
    return (req.join(feed, "_k")
            .select("requested_id", "id", "route_id", "comment", "created_at", "user_name", "user_id"))


def users_with_saves(users: DataFrame, saves: DataFrame) -> DataFrame:
    """Every user with each of their saves; users without saves once with NULL save columns."""
    s = saves.select("user_id", F.col("id").alias("save_id"), "route_id", "saved_at")
    u = users.select(F.col("id").alias("user_id"), "name", "email")
    return u.join(s, "user_id", "left").select("user_id", "name", "email", "save_id", "route_id", "saved_at")


def is_route_saved(pairs: DataFrame, saves: DataFrame) -> DataFrame:
    """Distinct (user_id, route_id) clicks flagged by whether that save exists.

    Route ids compare ignoring case and trailing spaces; '_rev' is kept.
    """
    p = pairs.select("user_id", "route_id").distinct()
    s = saves.select("user_id", ci_key("route_id").alias("_k")).distinct().withColumn("saved", F.lit(True))
    return (p.withColumn("_k", ci_key("route_id")).join(s, ["user_id", "_k"], "left")
            .select("user_id", "route_id", F.coalesce("saved", F.lit(False)).alias("saved")))


def active_users(users: DataFrame, role: str | None = None) -> DataFrame:
    """Ids of users whose status is active (NULL counts as active), optionally of one role."""
    u = users.where(status_of() == "active")
    if role:
        u = u.where(role_of() == role)
    return u.select(F.col("id").alias("_actor"))


def eligible_actions(actions: DataFrame, users: DataFrame, actor_col: str = "user_id",
                     role: str | None = None) -> DataFrame:
    """Actions whose actor exists and is active (optionally with ``role``)."""
    a = active_users(users, role)
    return actions.join(a, actions[actor_col] == a["_actor"], "left_semi")


def comments_by_route(feed: DataFrame) -> DataFrame:
    """The feed nested per route id: count and newest-first list of comments."""
    item = F.struct(F.col("created_at"), F.col("id"), F.col("comment"), F.col("user_name"), F.col("user_id"))
    g = feed.groupBy("route_id").agg(F.count(F.lit(1)).alias("n"), F.collect_list(item).alias("_c"))
    ordered = F.transform(F.sort_array("_c", asc=False), lambda c: F.struct(
        c["id"].alias("id"), c["comment"].alias("comment"), c["created_at"].alias("created_at"),
        c["user_name"].alias("user_name"), c["user_id"].alias("user_id")))
    return g.select("route_id", F.col("n").cast("bigint").alias("n"), ordered.alias("comments"))


def recent_searches(history: DataFrame, limit=50) -> DataFrame:
    """Each signed-in user's latest searches (distinct ids), with their 1-based rank."""
    n = take_limit(limit, 50, 100)
    s = history.where(F.col("user_id").isNotNull()).distinct()
    w = Window.partitionBy("user_id").orderBy(F.desc("searched_at"), F.desc("id"))
    return (s.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("user_id", "rank", "id", "route_id", "origin", "destination", "searched_at"))


def recent_saves(saves: DataFrame, limit=50) -> DataFrame:
    """Each user's latest saves with their 1-based rank."""
    n = take_limit(limit, 50)
    w = Window.partitionBy("user_id").orderBy(F.desc("saved_at"), F.desc("id"))
    return (saves.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("user_id", "rank", "id", "route_id", "from_location", "to_location", "saved_at"))


def site_stats(users: DataFrame, comments: DataFrame, routes: DataFrame) -> DataFrame:
    """One row: non-admin users (total, active, restricted), comments and routes.

    Three one-row aggregates combined with scalar subqueries.
    """
    non_admin = users.where(role_of() != "admin")
    u = non_admin.agg(F.count(F.lit(1)).alias("total_users"),
                      F.count(F.when(status_of() == "active", 1)).alias("active_users"),
                      F.count(F.when(status_of() == "restricted", 1)).alias("restricted_users"))
    return u.select(F.col("total_users").cast("bigint"), F.col("active_users").cast("bigint"),
                    F.col("restricted_users").cast("bigint"),
                    comments.select(F.count(F.lit(1)).cast("bigint")).scalar().alias("comments"),
                    routes.select(F.count(F.lit(1)).cast("bigint")).scalar().alias("routes"))


def activity_recency(history: DataFrame, as_of="2026-07-01 00:00:00") -> DataFrame:
    """Age label of each search relative to ``as_of``."""
    s = history.select("id", "searched_at").distinct()
    return s.select("id", recency_label("searched_at", as_of).alias("recency"))


def date_keys(history: DataFrame) -> DataFrame:
    """UTC date, YYYYMMDD key and display date of each search."""
    s = history.select("id", "searched_at").distinct()
    d = utc_date("searched_at")
    return s.select("id", d.alias("event_date"), date_key(d).alias("date_key"), display_date(d).alias("display"))
