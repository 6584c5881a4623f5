"""Suggestions for admins and riders: spellings, related routes and trips with one change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.itinerary import longest_minutes
from routewise.functions.keys import number_rows
from routewise.functions.text import canonical_route_id, fold, normalize_location, representative
from routewise.operators.matching import text_scores
from routewise.session import materialize

CONTAINED = 80.0


def _one_less(text: Column) -> Column:
    """The text with each of its characters left out in turn."""
    n = F.length(text)
    return F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                       lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, n)))


def _shortened(df: DataFrame, text: str) -> DataFrame:
    """(text, part): the text with none, any one and any two of its characters left out."""
    once = F.array_distinct(_one_less(F.col(text)))
    twice = F.flatten(F.transform(once, _one_less))
    return df.select(text, F.explode(F.array_distinct(F.concat(F.array(text), once, twice))).alias("part"))


def place_suggestions(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Catalogue places within two edits of typed texts that match no place.

    Two texts within two edits become equal when each loses at most two
    characters, so an equi-join of shortened texts finds every such pair; the
    edit distance then confirms it.  Texts more than two characters longer than
    the longest place are never shortened.
    """
    names = (routes.select(F.col("from_location").alias("name")).union(routes.select(F.col("to_location").alias("name")))
             .select("name", normalize_location("name").alias("t")).where("t != ''"))
    places = materialize(names.groupBy("t").agg(F.min("name").alias("place")))
    ends = F.array_distinct(F.array(normalize_location("from_text"), normalize_location("to_text")))
    typed = (requests.select("request_id", F.explode(ends).alias("typed")).where("typed != ''").distinct()
             .groupBy("typed").agg(F.count("*").alias("requests"))
             .join(places, F.col("typed") == F.col("t"), "left_anti"))
    longest = places.select(F.max(F.length("t")) + 2).scalar()
    typed = materialize(typed.where(F.length("typed") <= longest))
    near = (_shortened(typed.select("typed"), "typed").join(_shortened(places.select("t"), "t"), "part")
            .select("typed", "t").distinct()
            .withColumn("distance", F.levenshtein("typed", "t", 2)).where("distance > 0"))
    near = materialize(near)
    matched = text_scores(near.select(F.col("typed").alias("q")), places).where(F.col("score") >= CONTAINED)
    return (near.join(matched.select(F.col("q").alias("typed")).distinct(), "typed", "left_anti")
            .join(typed, "typed").join(places, "t").select("typed", "place", "distance", "requests"))


def related_routes(saves: DataFrame, routes: DataFrame, limit: int = 10, min_users: int = 2) -> DataFrame:
    """For each route, the ``limit`` routes whose savers overlap most with its own.

    Similarity is the share of users who saved both among those who saved
    either.  A user's saves are joined with each other, at most one pair of
    catalogue routes each, and counted before they are shuffled.
    """
    saved = saves.select("user_id", canonical_route_id("route_id").alias("saved"))
    known = representative(routes, "route_id", "route")
    spellings = saved.select("saved").distinct()
    labels = spellings.join(known, fold(spellings["saved"]) == fold(known["route_id"])).select("saved", "route").distinct()
    by_user = materialize(saved.where("user_id IS NOT NULL").join(labels, "saved").select("user_id", "route").distinct())
    savers = by_user.groupBy("route").agg(F.count("*").alias("savers")).where(F.col("savers") >= min_users)
    # Pairs are counted by number, which is much narrower than two route ids.
    savers = materialize(number_rows(savers, ["route"], "no"))
    kept = materialize(by_user.join(savers, "route").select("user_id", "no"))
    pairs = (kept.join(kept.select("user_id", F.col("no").alias("other_no")), "user_id").where("no < other_no")
             .groupBy("no", "other_no").agg(F.count("*").alias("common_users")).where(F.col("common_users") >= min_users))
    others = savers.select(F.col("no").alias("other_no"), F.col("route").alias("other"), F.col("savers").alias("other_savers"))
    both = (pairs.join(savers, "no").join(others, "other_no")
            .withColumn("similarity", F.col("common_users") / (F.col("savers") + F.col("other_savers") - F.col("common_users"))))
    # Each pair is suggested in both directions.
    ways = F.explode(F.array(F.struct(F.col("route").alias("route_id"), F.col("other").alias("related_route_id")),
                             F.struct(F.col("other").alias("route_id"), F.col("route").alias("related_route_id"))))
    best = Window.partitionBy("route_id").orderBy(F.desc("similarity"), F.desc("common_users"), "related_route_id")
    return (both.select(ways.alias("way"), "common_users", "similarity").select("way.*", "common_users", "similarity")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= limit)
            .select("route_id", "related_route_id", "position", "common_users", "similarity"))


def transfer_trips(routes: DataFrame) -> DataFrame:
    """The quickest trip with one change between places that no single route links.

    Routes run both ways and take the upper end of their duration.  Of parallel
    routes only the quickest can be part of an answer, so each pair of
    neighbours keeps one before legs are joined at the place of change.
    """
    names = routes.select(F.col("from_location").alias("name")).union(routes.select(F.col("to_location").alias("name")))
    labels = materialize(representative(names, "name", "place"))
    links = (routes.select("id", "route_id", "from_location", "to_location", longest_minutes("duration").alias("minutes"))
             .join(labels.select(F.col("name").alias("from_location"), F.col("place").alias("a")), "from_location")
             .join(labels.select(F.col("name").alias("to_location"), F.col("place").alias("b")), "to_location")
             .where("a != b"))
    legs = links.select("id", "route_id", "minutes", "a", "b").union(links.select("id", "route_id", "minutes", "b", "a"))
    quickest = materialize(legs.groupBy("a", "b").agg(
        F.min(F.when(F.col("minutes").isNotNull(), F.struct("minutes", "id", "route_id"))).alias("leg")))
    timed = quickest.where("leg IS NOT NULL")
    first = timed.select(F.col("a").alias("origin"), F.col("b").alias("change_at"), F.col("leg").alias("first"))
    second = timed.select(F.col("a").alias("change_at"), F.col("b").alias("destination"), F.col("leg").alias("second"))
    trip = F.struct((F.col("first.minutes") + F.col("second.minutes")).alias("minutes"), F.col("first.id").alias("first_id"),
                    F.col("second.id").alias("second_id"), "change_at", F.col("first.route_id").alias("first_route_id"),
                    F.col("second.route_id").alias("second_route_id"))
    best = (first.join(second, "change_at").where("origin < destination")
            .groupBy("origin", "destination").agg(F.min(trip).alias("trip")))
    linked = quickest.select(F.col("a").alias("origin"), F.col("b").alias("destination"))
    return (best.join(linked, ["origin", "destination"], "left_anti")
            .select("origin", "destination", "trip.change_at", "trip.first_route_id", "trip.second_route_id", "trip.minutes"))
