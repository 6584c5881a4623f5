"""Declared schemas of the operational tables, the warehouse and change queues."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, I, TS, D, B = T.LongType(), T.StringType(), T.IntegerType(), T.TimestampType(), T.DateType(), T.BooleanType()

_ATOMS = {"bigint": L, "string": S, "int": I, "timestamp": TS, "date": D, "boolean": B,
          "rating": T.DecimalType(3, 2), "double": T.DoubleType()}


def ddl(spec: str) -> T.StructType:
    """A flat StructType from ``"name type, name type"`` with the atomic types above.

    ``rating`` stands for DECIMAL(3,2), the warehouse's mean-rating type.
    """
    fields = []
    for part in spec.split(","):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _ATOMS[typ.strip()], True))
    return T.StructType(fields)


USERS = ddl("id bigint, name string, email string, role string, status string, "
            "created_at timestamp, updated_at timestamp")
ROUTES = ddl("id bigint, route_id string, from_location string, to_location string, duration string, "
             "fare string, transport_type string, tags string, steps string, created_at timestamp, "
             "map_embed_url string, search_count bigint")
SAVED_ROUTES = ddl("id bigint, user_id bigint, route_id string, from_location string, to_location string, "
                   "saved_at timestamp")
COMMENTS = ddl("id bigint, user_id bigint, route_id string, comment string, rating int, created_at timestamp")
SEARCH_HISTORY = ddl("id bigint, user_id bigint, route_id string, origin string, destination string, "
                     "searched_at timestamp")
SEARCH_ARRIVALS = ddl("search_id bigint, arrived_at timestamp")
SEARCH_REQUESTS = ddl("request_id bigint, user_id bigint, from_text string, to_text string, ts timestamp")

FORM_STEP = ddl("title string, transport string, instruction string, signboard string, alightAt string, "
                "fare string, mapEmbed string")
ROUTE_EDITS = T.StructType([
    T.StructField("seq", L), T.StructField("ts", TS), T.StructField("action", S),
    T.StructField("route_id", S), T.StructField("from_location", S), T.StructField("to_location", S),
    T.StructField("duration", S), T.StructField("fare", S), T.StructField("transport_type", S),
    T.StructField("tags", S), T.StructField("steps", T.ArrayType(FORM_STEP)),
    T.StructField("map_embed_url", S),
])
ACCOUNT_EVENTS = ddl("seq bigint, ts timestamp, actor_id bigint, action string, user_id bigint, "
                     "name string, email string, status string")
SAVE_ACTIONS = ddl("seq bigint, ts timestamp, action string, user_id bigint, route_id string, "
                   "from_location string, to_location string")
COMMENT_ACTIONS = ddl("seq bigint, ts timestamp, actor_id bigint, action string, comment_id bigint, "
                      "route_id string, comment string")
HISTORY_DELETES = ddl("seq bigint, ts timestamp, actor_id bigint, search_id bigint")

# Warehouse tables.
DIM_DATE = ddl("date_key int, full_date date, day int, month int, quarter int, year int")
DIM_ROUTE = ddl("route_key bigint, route_id string, origin string, destination string")
DIM_USER = ddl("user_key bigint, user_id bigint, role string")
FACT_ROUTE_USAGE = ddl("date_key int, route_key bigint, user_key bigint, search_count bigint, "
                       "save_count bigint, average_rating rating")

# A parsed itinerary step, as stored in the catalogue's JSON.
STEP = ddl("num int, title string, transport string, instruction string, signboard string, "
           "alightAt string, fare string, mapQuery string, mapEmbed string")
STEPS = T.ArrayType(STEP)
TAGS = T.ArrayType(S)

TABLES = {
    "users": USERS,
    "routes": ROUTES,
    "saved_routes": SAVED_ROUTES,
    "comments": COMMENTS,
    "search_history": SEARCH_HISTORY,
    "search_arrivals": SEARCH_ARRIVALS,
    "search_requests": SEARCH_REQUESTS,
    "route_edits": ROUTE_EDITS,
    "account_events": ACCOUNT_EVENTS,
    "save_actions": SAVE_ACTIONS,
    "comment_actions": COMMENT_ACTIONS,
    "history_deletes": HISTORY_DELETES,
    "dim_date": DIM_DATE,
    "dim_route": DIM_ROUTE,
    "dim_user": DIM_USER,
    "fact_route_usage": FACT_ROUTE_USAGE,
}
