"""How people use the catalogue over time, and where it fails them.

Activity logs are first reduced to one row per user and month or per user and
route, with map-side combining; route ids are compared under the folding
collation only after that, on their distinct spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.functions.dates import utc_date
from routewise.functions.text import canonical_route_id, fold
from routewise.operators import matching as M
from routewise.session import materialize


def _month_number(ts: str) -> Column:
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day)


def user_retention(users: DataFrame, history: DataFrame, saves: DataFrame, comments: DataFrame) -> DataFrame:
    """Share of each monthly sign-up cohort that is active in each month since.

    Searches, saves and comments count as activity; months without an active
    user have no row.
    """
    joined = users.select(F.col("id").alias("user_id"), F.date_format(utc_date("created_at"), "yyyy-MM").alias("cohort"),
                          _month_number("created_at").alias("signed_up"))
    sizes = joined.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    logs = ((history, "searched_at"), (saves, "saved_at"), (comments, "created_at"))
    months = None
    for log, ts in logs:
        part = log.where("user_id IS NOT NULL").select("user_id", _month_number(ts).alias("month"))
        months = part if months is None else months.unionByName(part)
    active = (months.distinct().join(joined, "user_id").where("month >= signed_up")
              .groupBy("cohort", (F.col("month") - F.col("signed_up")).cast("int").alias("months_after"))
              .agg(F.count("*").alias("active_users")))
    return active.join(sizes, "cohort").select("cohort", "months_after", "cohort_size", "active_users",
                                               (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def search_to_save(history: DataFrame, saves: DataFrame) -> DataFrame:
    """Per searched route: users who searched it, and those who saved it at or after their first search."""
    def per_user(log: DataFrame, found: Column) -> DataFrame:
        known = log.where("user_id IS NOT NULL AND route_id != ''")
        return materialize(known.groupBy(canonical_route_id("route_id").alias("spelling"), "user_id").agg(found.alias("at")))

    searched, saved = per_user(history, F.min("searched_at")), per_user(saves, F.max("saved_at"))
    routes = searched.groupBy(fold("spelling").alias("key")).agg(F.min("spelling").alias("route_id"))
    spellings = searched.select("spelling").union(saved.select("spelling")).distinct()
    named = spellings.join(routes, fold("spelling") == F.col("key")).select("spelling", "route_id")
    never = F.lit(None).cast("timestamp")
    both = (searched.select("spelling", "user_id", F.col("at").alias("searched"), never.alias("saved"))
            .union(saved.select("spelling", "user_id", never, "at")))
    users = (both.join(named, "spelling").groupBy("route_id", "user_id")
             .agg(F.min("searched").alias("searched"), F.max("saved").alias("saved")).where("searched IS NOT NULL"))
    return (users.groupBy("route_id").agg(F.count("*").alias("searchers"), F.count_if(F.col("saved") >= F.col("searched")).alias("savers"))
            .withColumn("conversion", F.col("savers") / F.col("searchers")))


def dangling_routes(routes: DataFrame, history: DataFrame, saves: DataFrame, comments: DataFrame) -> DataFrame:
    """Route ids in use that the catalogue does not hold, with what refers to them."""
    def references(log: DataFrame, kind: str, ts: str) -> DataFrame:
        return log.where("route_id != ''").select(canonical_route_id("route_id").alias("spelling"), F.lit(kind).alias("kind"),
                                                  "id", "user_id", F.col(ts).alias("used"))

    refs = (references(saves, "save", "saved_at").union(references(comments, "comment", "created_at"))
            .union(references(history, "search", "searched_at")))
    spellings = materialize(refs.select("spelling").distinct())
    groups = spellings.groupBy(fold("spelling").alias("key")).agg(F.min("spelling").alias("route_id"))
    missing = groups.join(routes.select(fold("route_id").alias("key")).distinct(), "key", "left_anti")
    named = spellings.join(missing, fold("spelling") == F.col("key")).select("spelling", "route_id")
    count = lambda kind: F.count_if(F.col("kind") == kind)
    # Copies of a log row go first; then each user's rows are counted, so a busy route is no single group of rows.
    per_user = (refs.join(named, "spelling").distinct().groupBy("route_id", "user_id")
                .agg(count("save").alias("saves"), count("comment").alias("comments"), count("search").alias("searches"),
                     F.max("used").alias("last_used")))
    return per_user.groupBy("route_id").agg(
        F.sum("saves").alias("saves"), F.sum("comments").alias("comments"), F.sum("searches").alias("searches"),
        F.count("user_id").alias("users"), F.max("last_used").alias("last_used"))


def unserved_demand(requests: DataFrame, routes: DataFrame, min_score: float = M.MIN_SCORE) -> DataFrame:
    """Typed origin-destination pairs for which no route, in either direction, fits both ends; most asked first.

    ``half_answered`` tells that the matcher still answers the pair with a
    route that fits one end only.
    """
    asked = materialize(M.normalized_requests(requests).where("NOT rejected").groupBy("a", "b").agg(
        F.count("*").alias("requests"), F.count_distinct("user_id").alias("users"), F.max("ts").alias("last_asked")))
    pairs = asked.select("a", "b")
    index = M.CatalogIndex.build(routes, materialize)
    fits = M.text_fits(pairs.select(F.col("a").alias("q")).union(pairs.select("b")), index)
    both = f"sa > 0 AND sb > 0 AND sa >= {min_score} AND sb >= {min_score}"
    # Most served pairs are so by the areas that fit them best; only the others try all.
    served = materialize(fits.routes(pairs, f"{both} AND sa = top_a AND sb = top_b").select("a", "b").distinct())
    served = served.union(fits.routes(pairs.join(served, ["a", "b"], "left_anti"), both).select("a", "b").distinct())
    unserved = materialize(asked.join(served, ["a", "b"], "left_anti"))
    answered = (M.best_for_pairs(unserved.select("a", "b"), index, fits).where(F.col("score") >= min_score)
                .select("a", "b", F.lit(True).alias("answered")))
    return (unserved.join(answered, ["a", "b"], "left")
            .select(F.col("a").alias("from_norm"), F.col("b").alias("to_norm"), "requests", "users", "last_asked",
                    F.coalesce("answered", F.lit(False)).alias("half_answered"))
            .orderBy(F.desc("requests"), "from_norm", "to_norm"))
