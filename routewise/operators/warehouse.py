"""Warehouse load: from the search log and saves to a date x route x user star.

Plan at scale
-------------
* Searches and saves are unioned and aggregated twice: per (bucket, id),
  which removes copies of a search and spreads even a very hot bucket over
  all tasks, then per bucket (date, route id, user) from partial counts.
  All fact-sized aggregates have numeric buffers only (hash aggregation).
* Route ids that differ only in case, accents or trailing spaces are one
  route.  That collated comparison sorts, so it runs on the distinct route
  ids (catalogue-sized), never on the log.
* A route's labels come from its first activity row (searches before saves,
  then lowest id).  The winning ids are found with numeric minima and the
  labels fetched by joining those few ids back; adaptive execution turns
  that join into a broadcast once it has measured the small side.
* Anonymous rows never enter a join on user id: NULL would be one hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.functions.dates import date_key, utc_date
from routewise.functions.keys import max_or_zero, number_rows
from routewise.functions.text import fallback_route_id, fold
from routewise.session import materialize

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"
SEARCH, SAVE = 0, 1
BUCKET = ["date_key", "rid", "user_id"]
# Tasks that may share the rows of one bucket.
ID_SHARES = 64


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
                                 .alias("full_date"))
    return days.select(date_key("full_date").alias("date_key"), "full_date",
                       F.dayofmonth("full_date").alias("day"), F.month("full_date").alias("month"),
                       F.quarter("full_date").alias("quarter"), F.year("full_date").alias("year"))


def join_users(df: DataFrame, users: DataFrame, key: str, user_col: str = "user_id") -> DataFrame:
    """Left-join ``users`` by their column ``key``, which is dropped; anonymous rows match nobody.

    Anonymous rows look for a hash of their own columns, so the shuffle spreads
    them over all tasks instead of sending them to the one of the NULL key.
    """
    wanted = F.coalesce(F.col(user_col), F.xxhash64(*df.columns))
    return df.join(users, (wanted == F.col(key)) & F.col(user_col).isNotNull(), "left").drop(key)


def with_roles(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the stored role of each row's user."""
    return join_users(df, users.select(F.col("id").alias("_uid"), "role"), "_uid")


def distinct_searches(history: DataFrame) -> DataFrame:
    """One row per search id; repeated log rows are identical copies."""
    return history.distinct()


def extract_searches(history: DataFrame, users: DataFrame) -> DataFrame:
    """Every search once, with its UTC date and the user's stored role."""
    s = distinct_searches(history).withColumn("search_date", utc_date("searched_at"))
    return with_roles(s, users).select("id", "user_id", "route_id", "origin", "destination",
                                       "searched_at", "search_date", "role")


def extract_saves(saves: DataFrame, users: DataFrame) -> DataFrame:
    """Every save with its UTC date and the user's role; endpoints renamed origin/destination."""
    s = saves.select("id", "user_id", "route_id", F.col("from_location").alias("origin"),
                     F.col("to_location").alias("destination"), "saved_at",
                     utc_date("saved_at").alias("save_date"))
    return with_roles(s, users)


def activity(history: DataFrame, saves: DataFrame) -> DataFrame:
    """Searches and saves as one stream of rows: src, id, user, bucket route id, labels, date key."""
    def shape(df, src, ts, o, d):
        return df.select(
            F.lit(src).alias("src"), "id", "user_id",
            fallback_route_id("route_id", o, d).alias("rid"),
            F.col(o).alias("origin"), F.col(d).alias("destination"),
            date_key(utc_date(ts)).alias("date_key"))
    return (shape(history, SEARCH, "searched_at", "origin", "destination")
            .unionByName(shape(saves, SAVE, "saved_at", "from_location", "to_location")))


def bucket_counts(acts: DataFrame) -> DataFrame:
    """Per (date_key, rid, user_id): search and save counts and the lowest id of each kind.

    Two aggregations, both combined inside each task before their shuffle.
    The first removes copies of a search and is shuffled on (bucket, id), so
    even a bucket holding a large share of all rows spreads over every task.
    The second counts per bucket from at most one partial row per bucket and
    task.  Aggregate buffers are numeric only, so both are hash aggregations.
    """
    per_row = acts.groupBy(*BUCKET, "src", "id").agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(*BUCKET).agg(
        F.count(F.when(F.col("src") == SEARCH, 1)).cast("bigint").alias("search_count"),
        F.count(F.when(F.col("src") == SAVE, 1)).cast("bigint").alias("save_count"),
        F.min(F.when(F.col("src") == SEARCH, F.col("id"))).alias("first_search_id"),
        F.min(F.when(F.col("src") == SAVE, F.col("id"))).alias("first_save_id"))


def sorted_bucket_counts(acts: DataFrame) -> DataFrame:
    """The rows of ``bucket_counts`` dealt by range of date, route and user, ready for a write by month.

    Rows are shuffled by bucket and a share of its ids, so a bucket holding a
    large share of all rows spreads over many tasks, which remove copies and
    count.  The shuffle by range takes one row per bucket and share and is
    also the one that brings a bucket together.
    """
    shared = acts.select(*BUCKET, "src", "id", F.pmod("id", F.lit(ID_SHARES)).alias("_share")).repartition(*BUCKET, "_share")
    per_row = shared.groupBy(*BUCKET, "_share", "src", "id").agg(F.count(F.lit(1)).alias("_copies"))
    per_share = per_row.groupBy(*BUCKET, "_share").agg(
        F.count(F.when(F.col("src") == SEARCH, 1)).alias("search_count"),
        F.count(F.when(F.col("src") == SAVE, 1)).alias("save_count"),
        F.min(F.when(F.col("src") == SEARCH, F.col("id"))).alias("first_search_id"),
        F.min(F.when(F.col("src") == SAVE, F.col("id"))).alias("first_save_id"))
    return per_share.drop("_share").repartitionByRange(*BUCKET).groupBy(*BUCKET).agg(
        F.sum("search_count").cast("bigint").alias("search_count"),
        F.sum("save_count").cast("bigint").alias("save_count"),
        F.min("first_search_id").alias("first_search_id"),
        F.min("first_save_id").alias("first_save_id"))


def first_row_src_id(first_search: Column, first_save: Column) -> tuple[Column, Column]:
    """(src, id) of the first activity row: the lowest search, else the lowest save."""
    src = F.when(first_search.isNotNull(), F.lit(SEARCH)).otherwise(F.lit(SAVE))
    return src, F.coalesce(first_search, first_save)


def fetch_labels(keys: DataFrame, acts: DataFrame) -> DataFrame:
    """Origin and destination of the activity rows named by ``keys`` (src, id, ...)."""
    rows = acts.select("src", "id", "origin", "destination")
    hit = keys.join(rows, ["src", "id"], "inner")
    other = [c for c in keys.columns if c not in ("src", "id")]
    # Copies of a search are identical, so any of them gives the labels.
    return hit.groupBy("src", "id", *other).agg(F.min("origin").alias("origin"),
                                                F.min("destination").alias("destination"))


def usage_buckets(history: DataFrame, saves: DataFrame, users: DataFrame) -> DataFrame:
    """Daily buckets per exact route id and user, with labels and role of the first row."""
    acts = activity(history, saves)
    b = bucket_counts(acts)
    src, id_ = first_row_src_id(F.col("first_search_id"), F.col("first_save_id"))
    keyed = b.select(*BUCKET, "search_count", "save_count", src.alias("src"), id_.alias("id"))
    labelled = fetch_labels(keyed, acts)
    out = with_roles(labelled, users)
    return out.select("date_key", F.col("rid").alias("route_id"), "user_id", "origin", "destination",
                      "role", "search_count", "save_count")


@dataclass
class RouteGroups:
    """Exact route id -> route group, and the groups with their first-row spelling."""
    route_map: DataFrame   # rid, route_id (canonical spelling), src, id
    groups: DataFrame      # route_id, src, id


def route_groups(buckets: DataFrame) -> RouteGroups:
    """Merge route ids equal under the folding collation; pick each group's first row.

    Runs on the distinct route ids only.
    """
    exact = buckets.groupBy("rid").agg(F.min("first_search_id").alias("fs"),
                                       F.min("first_save_id").alias("fv"))
    w = Window.partitionBy(fold("rid")).orderBy(F.col("fs").asc_nulls_last(), F.col("fv").asc_nulls_last(),
                                                F.col("rid"))
    src, id_ = first_row_src_id(F.first("fs").over(w), F.first("fv").over(w))
    route_map = exact.select("rid", F.first("rid").over(w).alias("route_id"), src.alias("src"),
                             id_.alias("id"))
    return RouteGroups(route_map, group_rows(route_map))


def group_rows(route_map: DataFrame) -> DataFrame:
    """One row per route group: its spelling and first activity row."""
    return route_map.where(F.col("rid") == F.col("route_id")).select("route_id", "src", "id")


def dim_route(groups: DataFrame, acts: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Route dimension: existing members unchanged, unseen groups appended with new keys."""
    labelled = fetch_labels(groups, acts).select("route_id", "origin", "destination")
    if existing is None:
        return number_rows(labelled, ["route_id"], "route_key").select(
            "route_key", "route_id", "origin", "destination")
    new = labelled.join(existing, fold(labelled["route_id"]) == fold(existing["route_id"]), "left_anti")
    keyed = number_rows(new, ["route_id"], "route_key", start=max_or_zero(existing, "route_key"))
    return existing.select("route_key", "route_id", "origin", "destination").unionByName(
        keyed.select("route_key", "route_id", "origin", "destination"))


def dim_user(buckets: DataFrame, users: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """User dimension: existing members (and roles) unchanged, new signed-in users appended."""
    seen = buckets.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    if existing is not None:
        seen = seen.join(existing.select("user_id"), "user_id", "left_anti")
    roles = users.select(F.col("id").alias("user_id"), "role")
    new = (seen.join(roles, "user_id", "left")
           .select("user_id", F.coalesce("role", F.lit("user")).alias("role")))
    start = 0 if existing is None else max_or_zero(existing, "user_key")
    keyed = number_rows(new, ["user_id"], "user_key", start=start).select("user_key", "user_id", "role")
    return keyed if existing is None else existing.select("user_key", "user_id", "role").unionByName(keyed)


def route_keys(route_map: DataFrame, dim_route_df: DataFrame) -> DataFrame:
    """Exact route id -> route_key, through the collated route id (both sides small)."""
    return (route_map.select("rid", "route_id").join(
        dim_route_df.select(F.col("route_id").alias("_d"), "route_key"),
        fold(F.col("route_id")) == fold(F.col("_d"))).select("rid", "route_key"))


def fact_route_usage(buckets: DataFrame, rkeys: DataFrame, dim_user_df: DataFrame, sort_out: bool = False) -> DataFrame:
    """Facts at (date_key, route_key, user_key); buckets of one route group add up.

    ``user_id`` is kept beside ``user_key`` so reports need not join the user
    dimension back.  With ``sort_out`` the rows are dealt by range before they
    are added up, ready for a write by month.
    """
    keys = dim_user_df.select(F.col("user_id").alias("_uid"), "user_key")
    keyed = join_users(buckets.join(rkeys, "rid").select("date_key", "route_key", "user_id", "search_count", "save_count"), keys, "_uid")
    if sort_out:
        keyed = keyed.repartitionByRange("date_key", "route_key", "user_id")
    f = (keyed.groupBy("date_key", "route_key", "user_id", "user_key")
         .agg(F.sum("search_count").alias("search_count"), F.sum("save_count").alias("save_count")))
    return f.select(
        "date_key", "route_key", "user_key", "user_id",
        F.col("search_count").cast("bigint").alias("search_count"),
        F.col("save_count").cast("bigint").alias("save_count"),
        F.lit(None).cast("decimal(3,2)").alias("average_rating"))


@dataclass
class Star:
    """The four warehouse tables (facts carry user_id besides user_key).

    ``facts_between`` optionally reads only the facts of months ``lo..hi``
    (YYYYMM, either end open), so a date-filtered question lists and reads
    only those month folders of a published star.
    """
    dim_date: DataFrame
    dim_route: DataFrame
    dim_user: DataFrame
    facts: DataFrame
    facts_between: object = None


def build_star(spark: SparkSession, history: DataFrame, saves: DataFrame, users: DataFrame,
               existing_routes: DataFrame | None = None, existing_users: DataFrame | None = None,
               calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END), materialized: bool = True) -> Star:
    """The star over the given logs.

    With ``materialized`` the buckets, dimensions and facts are each computed
    once and checkpointed, so the several uses of each read written rows.
    """
    keep = materialize if materialized else (lambda df: df)
    acts = activity(history, saves)
    buckets = keep(bucket_counts(acts))
    rg = route_groups(buckets)
    droute = keep(dim_route(rg.groups, acts, existing_routes))
    duser = keep(dim_user(buckets, users, existing_users))
    facts = keep(fact_route_usage(buckets, route_keys(rg.route_map, droute), duser))
    return Star(dim_date(spark, *calendar), droute, duser, facts)


def facts_with_natural_keys(star: Star) -> DataFrame:
    """Facts with route_id, labels, user_id and role (the refresh's answer).

    Only staff accounts, which are few, have a role other than 'user'.  They
    alone are looked up, so the facts are not shuffled by user.
    """
    r = star.dim_route.select("route_key", "route_id", "origin", "destination")
    staff = star.dim_user.where("role != 'user'").select("user_key", F.col("role").alias("_role"))
    role = F.when(F.col("user_key").isNotNull(), F.coalesce("_role", F.lit("user")))
    return (star.facts.join(F.broadcast(staff), "user_key", "left").join(r, "route_key")
            .select("date_key", "route_id", "origin", "destination", "user_id", role.alias("role"), "search_count", "save_count"))
