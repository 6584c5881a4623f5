"""The catalogue as it was at the time of each search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.scans import last_value
from routewise.functions.text import blank_to_null, trim_space
from routewise.operators.changes import judge_edits
from routewise.session import materialize

DAY = 86_400_000_000


def routes_as_of(history: DataFrame, routes: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per distinct logged search of a route: whether it was listed then, its ends and fare.

    The state at a time is what the accepted edit with the highest ``seq`` among those
    made by then left; before any, the given route.  Searches and edits of a route are
    laid on one time line and every search takes over the edit in force.  The line is
    scanned in pieces of a day, so a busy route is neither multiplied by its edits nor
    left to one task.
    """
    accepted = materialize(judge_edits(routes, edits, whole_ends=True).where("reason IS NULL"))
    searches = (history.where("route_id IS NOT NULL AND route_id != ''").dropDuplicates(["id"])
                .select(F.lower("route_id").alias("_k"), F.col("id").alias("search_id"), "route_id",
                        (F.unix_micros("searched_at") * 2 + 1).alias("_at"), F.lit(None).cast("bigint").alias("_seq")))
    so_far = F.max("_seq").over(Window.partitionBy("_k").orderBy("_at"))
    changes = (accepted.groupBy("_k", (F.unix_micros("ts") * 2).alias("_at")).agg(F.max("seq").alias("_seq"))
               .withColumn("_seq", so_far))
    line = searches.unionByName(changes, allowMissingColumns=True)
    found = last_value(line, ["_k"], "_at", F.col("_seq"), "edit_seq", width=2 * DAY).where("search_id IS NOT NULL")
    left = accepted.select(F.col("seq").alias("edit_seq"), (F.col("action") != "delete").alias("_kept"), trim_space("from_location").alias("_from"),
                           trim_space("to_location").alias("_to"), blank_to_null("fare").alias("_fare"))
    given = (routes.groupBy(F.lower("route_id").alias("_k"))
             .agg(F.min_by(F.struct("from_location", "to_location", "fare"), "id").alias("_given")))
    edited = F.col("edit_seq").isNotNull()
    rows = found.join(left, "edit_seq", "left").join(given, "_k", "left").withColumn(
        "listed", F.when(edited, F.col("_kept")).otherwise(F.col("_given").isNotNull()))

    def value(new: str, old: str):
        return F.when(F.col("listed"), F.when(edited, F.col(new)).otherwise(F.col(f"_given.{old}"))).alias(old)

    return rows.select("search_id", "route_id", "listed", "edit_seq", value("_from", "from_location"), value("_to", "to_location"), value("_fare", "fare"))
