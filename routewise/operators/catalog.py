"""The route catalogue: listing, lookup, search, ranking by the live counter,
validation, itinerary reshaping and the text rules of admin forms.

The catalogue is small (tens of thousands of routes) but every operator
here is still a plain distributed plan: the only global orderings are top-k
sorts (``TakeOrderedAndProject``) and the catalogue's own ``ORDER BY id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions import itinerary as it
from routewise.functions.text import (blank_to_null, canonical_route_id, ci_key, escape_like_backslash, fold,
                                      is_blank, normalize_location, representative, route_slug)
from routewise.operators.olap import take_limit
from routewise.schemas import COMMENTS, ROUTES

ROUTE_COLUMNS = ["id", "route_id", "from_location", "to_location", "duration", "fare", "transport_type",
                 "tags", "steps", "created_at", "map_embed_url", "search_count"]

EMBED_PREFIX = "https://maps.example.com/embed"
SEARCH_BASE = "https://maps.example.com/search/?api=1&query="


def parse_itineraries(routes: DataFrame) -> DataFrame:
    """id, parsed tags and steps, and whether either text was malformed JSON."""
    return routes.select("id", it.parsed_tags().alias("tags"), it.parsed_steps().alias("steps"),
                         it.itinerary_malformed().alias("malformed"))


def with_parsed_itineraries(routes: DataFrame) -> DataFrame:
    """Catalogue rows with tags and steps parsed and a step count."""
    return (routes.withColumns({"_t": it.parsed_tags(), "_s": it.parsed_steps()})
            .drop("tags", "steps").withColumnsRenamed({"_t": "tags", "_s": "steps"})
            .withColumn("step_count", it.step_count("steps"))
            .select(*ROUTE_COLUMNS, "step_count"))


def list_routes(routes: DataFrame) -> DataFrame:
    """The catalogue by id with parsed tags and steps and a step count (0 when NULL)."""
    return with_parsed_itineraries(routes).orderBy("id")


def itinerary_steps(routes: DataFrame) -> DataFrame:
    """One row per parsed step with position, step count and first/last flags."""
    p = routes.select("id", "route_id", it.parsed_steps().alias("steps"))
    x = p.select("id", "route_id", F.size("steps").cast("int").alias("step_count"),
                 F.posexplode("steps").alias("pos", "s"))
    return x.select("id", "route_id", (F.col("pos") + 1).cast("int").alias("position"), "step_count",
                    (F.col("pos") == 0).alias("is_first"), (F.col("pos") + 1 == F.col("step_count")).alias("is_last"),
                    F.col("s.num").alias("num"), F.col("s.title").alias("title"),
                    F.col("s.transport").alias("transport"), F.col("s.instruction").alias("instruction"),
                    F.col("s.alightAt").alias("alight_at"), F.col("s.fare").alias("fare"))


def reverse_routes(routes: DataFrame) -> DataFrame:
    """Return trips: suffixed id, swapped endpoints, steps reversed and renumbered."""
    p = routes.select("id", "route_id", "from_location", "to_location", it.parsed_steps().alias("steps"))
    rs = it.reversed_steps("steps")
    return p.select("id", F.concat("route_id", F.lit("_rev")).alias("route_id"),
                    F.col("to_location").alias("from_location"), F.col("from_location").alias("to_location"),
                    rs.alias("steps"), F.size(rs).cast("int").alias("step_count"))


def transport_modes(routes: DataFrame) -> DataFrame:
    """One row per transport mode of each step: order, primary flag, family and label."""
    p = routes.select("id", it.parsed_steps().alias("steps"))
    steps = p.select("id", F.posexplode("steps").alias("sp", "s"))
    modes = steps.select("id", (F.col("sp") + 1).cast("int").alias("step_position"),
                         F.posexplode(it.mode_list(F.col("s.transport"))).alias("mp", "mode"))
    return modes.select("id", "step_position", (F.col("mp") + 1).cast("int").alias("mode_position"), "mode",
                        (F.col("mp") == 0).alias("is_primary"), it.mode_family("mode").alias("family"),
                        it.mode_label("mode").alias("label"))


def map_links(routes: DataFrame, embed_prefix: str = EMBED_PREFIX, search_base: str = SEARCH_BASE) -> DataFrame:
    """Per step: an allowed embedded map, else a search link with a readable label, else none."""
    p = routes.select("id", it.parsed_steps().alias("steps"))
    steps = p.select("id", F.posexplode("steps").alias("pos", "s"))
    s = F.col("s")
    return steps.select("id", (F.col("pos") + 1).cast("int").alias("position"),
                        it.map_kind(s, embed_prefix).alias("kind"), it.map_url(s, embed_prefix, search_base).alias("url"),
                        it.map_label(s, embed_prefix).alias("label"))


def route_slugs(routes: DataFrame) -> DataFrame:
    """Proposed slug of every route and whether the stored id equals it."""
    slug = route_slug("from_location", "to_location")
    return routes.select("id", "route_id", slug.alias("slug"), (slug == F.col("route_id")).alias("matches"))


def canonical_route_ids(df: DataFrame) -> DataFrame:
    """id, stored route_id and the id with one trailing ``_rev`` removed."""
    return df.select("id", "route_id", canonical_route_id("route_id").alias("canonical_route_id"))


def normalize_locations(requests: DataFrame) -> DataFrame:
    """Typed origin and destination normalised as the matcher compares them, per request."""
    r = requests.select("request_id", "from_text", "to_text").distinct()
    return r.select("request_id", normalize_location("from_text").alias("from_norm"),
                    normalize_location("to_text").alias("to_norm"))


def routes_by_id(routes: DataFrame, ids: DataFrame, id_col: str = "route_id") -> DataFrame:
    """Catalogue rows whose route_id equals a requested id ignoring case, accents, trailing spaces."""
    wanted = ids.select(F.col(id_col).alias("_want")).where(F.col("_want").isNotNull()).distinct()
    return routes.join(wanted, fold(routes["route_id"]) == fold(wanted["_want"]), "left_semi").select(*ROUTE_COLUMNS)


def search_routes(routes: DataFrame, origin: str, destination: str) -> DataFrame:
    """Routes whose origin contains one text OR whose destination contains the other.

    Case is ignored, accents are not; ``%`` and ``_`` in the texts are
    wildcards and a backslash is literal.
    """
    if not origin or not destination:
        raise ValueError("origin and destination are both required")
    po = "%" + escape_like_backslash(origin) + "%"
    pd_ = "%" + escape_like_backslash(destination) + "%"
    hit = F.col("from_location").ilike(po) | F.col("to_location").ilike(pd_)
    return routes.where(hit).select("id", "route_id", "from_location", "to_location").orderBy("id")


def popular_routes(routes: DataFrame, limit=4) -> DataFrame:
    """Top routes by the live search counter, ties by lowest id."""
    n = take_limit(limit, 4)
    return (routes.orderBy(F.desc("search_count"), "id").limit(n)
            .select("id", "route_id", "from_location", "to_location", "search_count"))


def route_leaderboard(routes: DataFrame, limit=10) -> DataFrame:
    """Top routes by the live counter with position and percent of the leader (at least 4)."""
    n = take_limit(limit, 10)
    top = routes.orderBy(F.desc("search_count"), "id").limit(n)
    # At most `limit` rows reach these windows.
    w = Window.orderBy(F.desc("search_count"), "id")
    leader = F.greatest(F.max("search_count").over(Window.partitionBy()), F.lit(1))
    pct = F.greatest(F.round(F.col("search_count") * 100.0 / leader, 0), F.lit(4)).cast("int")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "route_id", "from_location",
                      "to_location", "search_count", pct.alias("percent")).orderBy("position")


def locations(routes: DataFrame) -> DataFrame:
    """Distinct place names, merged ignoring case, accents and trailing spaces; smallest spelling."""
    names = routes.select(F.col("from_location").alias("n")).union(routes.select(F.col("to_location").alias("n")))
    return representative(names, "n", "location").select("location").distinct().orderBy("location")


LENGTH_LIMITS = {"route_id": 50, "from_location": 100, "to_location": 100, "duration": 50, "fare": 50,
                 "transport_type": 50, "map_embed_url": 1000}


def validate_rows(routes: DataFrame) -> DataFrame:
    """id, accepted and the first failed rule: required, length, json, duplicate."""
    required = is_blank("route_id") | is_blank("from_location") | is_blank("to_location")
    too_long = F.lit(False)
    for c, n in LENGTH_LIMITS.items():
        too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
    bad_json = it.is_malformed("tags") | it.is_malformed("steps")
    earlier = F.row_number().over(Window.partitionBy(ci_key("route_id")).orderBy("id")) > 1
    reason = (F.when(required, "required").when(too_long, "length").when(bad_json, "json")
              .when(F.col("route_id").isNotNull() & earlier, "duplicate"))
    return routes.select("id", reason.alias("reason")).select(
        "id", F.col("reason").isNull().alias("accepted"), "reason")


def ingest_split(routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted catalogue with parsed itineraries, rejected rows with a reason)."""
    reason = (F.when(is_blank("route_id") | is_blank("from_location") | is_blank("to_location")
                     | F.col("id").isNull(), "required")
              .when((F.length("route_id") > 50) | (F.length("from_location") > 100)
                    | (F.length("to_location") > 100), "length"))
    checked = routes.withColumn("reason", reason)
    ok = checked.where(F.col("reason").isNull())
    dup = F.row_number().over(Window.partitionBy(fold("route_id")).orderBy("id")) > 1
    ranked = ok.withColumn("reason", F.when(dup, "duplicate"))
    rejected = checked.where(F.col("reason").isNotNull()).unionByName(ranked.where(F.col("reason").isNotNull()))
    accepted = with_parsed_itineraries(ranked.where(F.col("reason").isNull()).drop("reason"))
    return accepted, rejected


def route_search_counts(routes: DataFrame, history: DataFrame) -> DataFrame:
    """Live counters advanced by the logged searches of each route (distinct ids)."""
    per = (history.select("id", "route_id").where(F.col("route_id").isNotNull() & (F.col("route_id") != ""))
           .distinct().groupBy(ci_key("route_id").alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
    r = routes.withColumn("_k", ci_key("route_id"))
    return (r.join(per, "_k", "left")
            .select("id", "route_id", (F.col("search_count") + F.coalesce("_n", F.lit(0))).cast("bigint")
                    .alias("search_count")))


def edit_forms(edits: DataFrame) -> DataFrame:
    return edits.where(F.col("action").isin("create", "update"))


def clean_route_fields(edits: DataFrame) -> DataFrame:
    """Admin-typed fields cleaned: tag list, comma mode text, trimmed text, peso-prefixed fare."""
    return edit_forms(edits).select(
        "seq", it.tag_list("tags").alias("tags"), it.mode_text("transport_type").alias("transport_type"),
        blank_to_null("duration").alias("duration"), it.clean_fare("fare").alias("fare"),
        blank_to_null("map_embed_url").alias("map_embed_url"))


def assemble_itineraries(edits: DataFrame) -> DataFrame:
    """Form steps to a numbered, cleaned itinerary; incomplete steps reject the edit."""
    ok = it.steps_complete("steps")
    return edit_forms(edits).select(
        "seq", ok.alias("ok"), F.when(ok, it.numbered_steps("steps")).alias("steps"))


def conform_routes(df: DataFrame) -> DataFrame:
    """Routes in any older layout brought to the current one.

    Absent columns get their defaults (``search_count`` 0, others NULL) and
    every column its current type, in the current order.
    """
    defaults = {"search_count": F.lit(0).cast("bigint")}
    cols = []
    for f in ROUTES.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_comments(df: DataFrame) -> DataFrame:
    """Comments in the older layout (no rating) brought to the current one."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in COMMENTS.fields])


def hidden_routes(routes: DataFrame) -> DataFrame:
    """Routes that free-text search never returns, because one with a lower id has the same two ends.

    Ends are compared as the matcher normalises them, in either direction.
    """
    a, b = normalize_location("from_location"), normalize_location("to_location")
    ends = routes.select("id", "route_id", a.alias("start"), F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
    shown = ends.groupBy("low", "high").agg(F.min_by(F.struct("id", "route_id", "start"), "id").alias("shown"))
    return (ends.join(shown, ["low", "high"]).where(F.col("id") > F.col("shown.id"))
            .select("id", "route_id", F.col("shown.id").alias("shown_id"), F.col("shown.route_id").alias("shown_route_id"),
                    (F.col("start") != F.col("shown.start")).alias("opposite")))
