"""Queued changes applied to table snapshots.

Each operator takes a snapshot and a table of changes (``seq`` orders them,
``ts`` stands for the time of the change) and returns the next snapshot and
the rejected changes with a reason.  Order only matters within one key
(route id, email, user, user and route), so every ordered rule is a window
partitioned by that key: the work spreads over the cluster by key and no
change table is ever gathered in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions import itinerary as it
from routewise.functions.keys import max_or_zero, number_rows
from routewise.functions.scans import Running, last_value, scan
from routewise.functions.text import blank_to_null, canonical_route_id, ci_key, is_blank, trim_space
from routewise.operators.activity import active_users, role_of
from routewise.session import materialize

@dataclass
class Applied:
    """The next snapshot of a table and the rejected changes (their columns plus ``reason``)."""
    table: DataFrame
    rejected: DataFrame


def first_reason(*rules: tuple[Column, str]) -> Column:
    out = None
    for cond, why in rules:
        out = F.when(cond, F.lit(why)) if out is None else out.when(cond, F.lit(why))
    return out


def pick_row(df: DataFrame, keys: list[str], last: bool = False) -> DataFrame:
    """The row with the lowest (or highest) ``seq`` per key, whole.

    An aggregation, not a window: it combines inside each task before the
    shuffle, so a key repeated millions of times costs one row per task.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    pick = F.max_by(row, "seq") if last else F.min_by(row, "seq")
    return df.groupBy(*keys).agg(pick.alias("_row")).select("_row.*")


def _admins(users: DataFrame) -> DataFrame:
    return users.where(role_of() == "admin").select(F.col("id").alias("_admin"))


# --- catalogue -------------------------------------------------------------------------------

def _tags_json(c) -> Column:
    return F.to_json(it.tag_list(c))


def _steps_json(c) -> Column:
    return F.to_json(it.numbered_steps(c), {"ignoreNullFields": "false"})


def insert_routes(routes: DataFrame, edits: DataFrame) -> Applied:
    """Creates in seq order; duplicates (ignoring case, trailing spaces), blanks and bad steps rejected."""
    c = edits.where(F.col("action") == "create").withColumn("_rid", trim_space("route_id"))
    invalid = first_reason((is_blank("route_id") | is_blank("from_location") | is_blank("to_location"), "required"),
                      (~it.steps_complete("steps"), "incomplete steps"))
    c = c.withColumn("reason", invalid).withColumn("_k", ci_key("_rid"))
    known = routes.select(ci_key("route_id").alias("_k")).distinct()
    valid = c.where(F.col("reason").isNull())
    fresh = valid.join(known, "_k", "left_anti")
    accepted = pick_row(fresh, ["_k"])
    dup = (valid.join(accepted.select("seq"), "seq", "left_anti").withColumn("reason", F.lit("duplicate")))
    rejected = c.where(F.col("reason").isNotNull()).unionByName(dup).select(*edits.columns, "reason")
    new = number_rows(accepted, ["seq"], "id", start=max_or_zero(routes, "id")).select(
        "id", F.col("_rid").alias("route_id"), trim_space("from_location").alias("from_location"),
        trim_space("to_location").alias("to_location"), blank_to_null("duration").alias("duration"),
        blank_to_null("fare").alias("fare"), it.mode_text("transport_type").alias("transport_type"),
        _tags_json("tags").alias("tags"), _steps_json("steps").alias("steps"), F.col("ts").alias("created_at"),
        blank_to_null("map_embed_url").alias("map_embed_url"), F.lit(0).cast("bigint").alias("search_count"))
    return Applied(routes.unionByName(new), rejected)


def update_routes(routes: DataFrame, edits: DataFrame) -> Applied:
    """The latest update per route id (ignoring case) overwrites every editable field."""
    u = edits.where(F.col("action") == "update").withColumn("_k", F.lower("route_id"))
    cand = pick_row(u, ["_k"], last=True)
    superseded = u.join(cand.select("seq"), "seq", "left_anti").withColumn("reason", F.lit("superseded"))
    r = routes.withColumn("_k", F.lower("route_id"))
    known = r.select("_k").distinct().withColumn("_known", F.lit(True))
    cand = cand.join(known, "_k", "left").withColumn("reason", first_reason(
        (F.col("_known").isNull(), "unknown route"),
        (is_blank("from_location") | is_blank("to_location"), "required")))
    ok = cand.where(F.col("reason").isNull()).select(
        "_k", trim_space("from_location").alias("n_from_location"), trim_space("to_location").alias("n_to_location"),
        blank_to_null("duration").alias("n_duration"), blank_to_null("fare").alias("n_fare"),
        blank_to_null("transport_type").alias("n_transport_type"), _tags_json("tags").alias("n_tags"),
        _steps_json("steps").alias("n_steps"), blank_to_null("map_embed_url").alias("n_map_embed_url"))
    j = r.join(ok, "_k", "left")
    hit = F.col("n_from_location").isNotNull()
    fields = ["from_location", "to_location", "duration", "fare", "transport_type", "tags", "steps", "map_embed_url"]
    table = j.select("id", "route_id", *[F.when(hit, F.col(f"n_{f}")).otherwise(F.col(f)).alias(f) for f in fields],
                     "created_at", "search_count").select(*routes.columns)
    rejected = cand.where(F.col("reason").isNotNull()).select(*edits.columns, "reason").unionByName(
        superseded.select(*edits.columns, "reason"))
    return Applied(table, rejected)


def delete_routes(routes: DataFrame, edits: DataFrame) -> Applied:
    """Routes named by deletes (ignoring case, trailing spaces) removed; nothing cascades."""
    d = edits.where(F.col("action") == "delete").withColumn("_k", ci_key("route_id"))
    keys = d.select("_k").distinct()
    r = routes.withColumn("_k", ci_key("route_id"))
    table = r.join(keys, "_k", "left_anti").drop("_k")
    rejected = (d.join(r.select("_k").distinct(), "_k", "left_anti")
                .withColumn("reason", F.lit("unknown route")).select(*edits.columns, "reason"))
    return Applied(table, rejected)


def judge_edits(routes: DataFrame, edits: DataFrame, whole_ends: bool = False) -> DataFrame:
    """The edits with ``_k``, the route they concern, and the ``reason`` why they are rejected, if they are.

    Existence after each edit is the last successful create (exists) or any
    delete (gone) so far, else the initial state; an edit is accepted against
    the existence just before it.  With ``whole_ends``, updates need both ends.
    """
    e = edits.withColumn("_k", F.lower(trim_space("route_id")))
    init = routes.select(F.lower("route_id").alias("_k"), F.lit(True).alias("_init")).distinct()
    e = e.join(init, "_k", "left").withColumn("_init", F.coalesce("_init", F.lit(False)))
    no_end = is_blank("from_location") | is_blank("to_location")
    valid_create = (F.col("action") == "create") & ~no_end & ~is_blank("route_id") & it.steps_complete("steps")
    flip = F.when(valid_create, F.lit(True)).when(F.col("action") == "delete", F.lit(False))
    e = last_value(e, ["_k"], "seq", flip, "_flip_before", inclusive=False)
    e = e.withColumn("_exists", F.coalesce(F.col("_flip_before"), F.col("_init"))).drop("_flip_before")
    return e.withColumn("reason", first_reason(
        ((F.col("action") == "create") & F.col("_exists"), "exists"),
        ((F.col("action") == "create") & ~valid_create, "required"),
        ((F.col("action").isin("update", "delete")) & ~F.col("_exists"), "unknown route"),
        (F.lit(whole_ends) & (F.col("action") == "update") & no_end, "required"),
        (~F.col("action").isin("create", "update", "delete"), "unknown action")))


def merge_catalog(routes: DataFrame, edits: DataFrame) -> Applied:
    """Creates, updates and deletes applied in seq order per route id (ignoring case).

    A route's final fields come from its last accepted create or update, its id,
    counter and creation time from its last accepted create (or the stored row).
    """
    r = routes.withColumn("_k", F.lower("route_id"))
    # The scanned edits feed several picks below: compute them once.
    e = materialize(judge_edits(routes, edits))
    acc = e.where(F.col("reason").isNull())
    last_any = pick_row(acc, ["_k"], last=True)
    alive_keys = last_any.where(F.col("action") != "delete").select("_k")
    deleted_keys = last_any.where(F.col("action") == "delete").select("_k")
    last_fields = (pick_row(acc.where(F.col("action") != "delete"), ["_k"], last=True)
                   .join(alive_keys, "_k", "left_semi"))
    last_create = (pick_row(acc.where(F.col("action") == "create"), ["_k"], last=True)
                   .join(alive_keys, "_k", "left_semi")
                   .select("_k", F.col("seq").alias("_cseq"), trim_space("route_id").alias("_crid"),
                           F.col("ts").alias("_cts")))
    new_ids = number_rows(last_create, ["_cseq"], "_cid", start=max_or_zero(routes, "id")).select(
        "_k", "_cid", "_crid", "_cts")
    fields = last_fields.select(
        "_k", F.lit(True).alias("_edited"), trim_space("from_location").alias("n_from_location"), trim_space("to_location").alias("n_to_location"),
        blank_to_null("duration").alias("n_duration"), blank_to_null("fare").alias("n_fare"),
        blank_to_null("transport_type").alias("n_transport_type"), _tags_json("tags").alias("n_tags"),
        _steps_json("steps").alias("n_steps"), blank_to_null("map_embed_url").alias("n_map_embed_url"))
    base = (r.join(deleted_keys, "_k", "left_anti")
            .select("_k", "id", "route_id", "from_location", "to_location", "duration", "fare", "transport_type",
                    "tags", "steps", "created_at", "map_embed_url", "search_count"))
    created = new_ids.select("_k", F.col("_cid").alias("id"), F.col("_crid").alias("route_id"),
                             F.col("_cts").alias("created_at"))
    # A created route replaces any stored row of its key (that row was deleted earlier in the batch).
    kept = base.join(created.select("_k"), "_k", "left_anti")
    cols = ["from_location", "to_location", "duration", "fare", "transport_type", "tags", "steps", "map_embed_url"]
    stored = kept.join(fields, "_k", "left").select(
        "_k", "id", "route_id",
        *[F.when(F.col("_edited"), F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
        "created_at", "search_count")
    made = created.join(fields, "_k").select(
        "_k", "id", "route_id", *[F.col(f"n_{c}").alias(c) for c in cols], "created_at",
        F.lit(0).cast("bigint").alias("search_count"))
    table = stored.unionByName(made).select(*routes.columns)
    rejected = e.where(F.col("reason").isNotNull()).select(*edits.columns, "reason")
    return Applied(table, rejected)


# --- accounts --------------------------------------------------------------------------------

def register_users(users: DataFrame, events: DataFrame, role: str = "user") -> Applied:
    """Sign-ups in seq order: trimmed name, normalised unused email, active, new id."""
    s = (events.where(F.col("action") == "signup")
         .withColumn("_name", trim_space("name")).withColumn("_email", F.lower(trim_space("email")))
         .withColumn("_k", ci_key("_email")))
    s = s.withColumn("reason", first_reason((is_blank("name") | is_blank("email"), "required")))
    valid = s.where(F.col("reason").isNull())
    fresh = valid.join(users.select(ci_key("email").alias("_k")).distinct(), "_k", "left_anti")
    accepted = pick_row(fresh, ["_k"])
    dup = valid.join(accepted.select("seq"), "seq", "left_anti").withColumn("reason", F.lit("email taken"))
    new = number_rows(accepted, ["seq"], "id", start=max_or_zero(users, "id")).select(
        "id", F.col("_name").alias("name"), F.col("_email").alias("email"), F.lit(role).alias("role"),
        F.lit("active").alias("status"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    rejected = s.where(F.col("reason").isNotNull()).unionByName(dup).select(*events.columns, "reason")
    return Applied(users.unionByName(new.select(*users.columns)), rejected)


def admin_checked(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events with ``reason`` set when the actor is not an admin or the target is unknown or an admin."""
    admins = _admins(users)
    targets = users.select(F.col("id").alias("user_id"), role_of().alias("_trole"))
    e = (events.join(admins, events["actor_id"] == admins["_admin"], "left")
         .join(targets, "user_id", "left"))
    return e.withColumn("reason", first_reason(
        (F.col("_admin").isNull(), "not an admin"),
        (F.col("_trole").isNull(), "unknown user"),
        (F.col("_trole") == "admin", "target is an admin")))


def update_users(users: DataFrame, events: DataFrame) -> Applied:
    """Latest admin edit per user sets name and email, unless the email is held by someone else."""
    e = events.where(F.col("action") == "edit")
    last = pick_row(e, ["user_id"], last=True)
    superseded = e.join(last.select("seq"), "seq", "left_anti").withColumn("reason", F.lit("superseded"))
    win = admin_checked(last, users).withColumn("_k", ci_key("email"))
    held = (users.select(F.col("id").alias("_holder"), ci_key("email").alias("_k"))
            .join(win.select("_k", "user_id"), "_k")
            .where(F.col("_holder") != F.col("user_id")).select("user_id").distinct()
            .withColumn("_held", F.lit(True)))
    shared = (win.where(F.col("_k").isNotNull()).groupBy("_k")
              .agg(F.count_distinct("user_id").alias("_n")).where("_n > 1")
              .select("_k", F.lit(True).alias("_shared")))
    win = win.join(held, "user_id", "left").join(shared, "_k", "left")
    win = win.withColumn("reason", F.coalesce(F.col("reason"), first_reason(
        (is_blank("name") | is_blank("email"), "required"),
        (F.col("_held").isNotNull() | F.col("_shared").isNotNull(), "email taken"))))
    ok = win.where(F.col("reason").isNull()).select(
        F.col("user_id").alias("id"), F.col("name").alias("n_name"), F.col("email").alias("n_email"),
        F.col("ts").alias("n_ts"))
    j = users.join(ok, "id", "left")
    hit = F.col("n_ts").isNotNull()
    table = j.select("id", F.when(hit, F.col("n_name")).otherwise(F.col("name")).alias("name"),
                     F.when(hit, F.col("n_email")).otherwise(F.col("email")).alias("email"), "role", "status",
                     "created_at", F.when(hit, F.col("n_ts")).otherwise(F.col("updated_at")).alias("updated_at"))
    rejected = (win.where(F.col("reason").isNotNull()).select(*events.columns, "reason")
                .unionByName(superseded.select(*events.columns, "reason")))
    return Applied(table, rejected)


def _status_after(cum: Column, setval: Column, setcum: Column, init: Column) -> Column:
    """Status after the events so far: the last set (or stored) status, then the toggles since."""
    base = F.when(setval.isNotNull(), setval).otherwise(init)
    k = cum - F.coalesce(setcum, F.lit(0))
    odd = (k % 2) == 1
    return (F.when(k == 0, base)
            .when(F.coalesce(base == "active", F.lit(False)), F.when(odd, "restricted").otherwise("active"))
            .otherwise(F.when(odd, "active").otherwise("restricted")))


def status_changes(users: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Final status per user (user_id, _after), the events that changed one, and the rejected events.

    After the last set (or from the stored status), k toggles give: the base
    when k = 0; from 'active', restricted for odd k and active for even k;
    from anything else, active for odd k and restricted for even k.
    """
    e = events.where(F.col("action").isin("set_status", "toggle_status"))
    e = admin_checked(e, users)
    e = e.withColumn("reason", F.coalesce(F.col("reason"), first_reason(
        ((F.col("action") == "set_status") & ~F.coalesce(F.col("status").isin("active", "restricted"),
                                                          F.lit(False)), "bad status"))))
    ok = e.where(F.col("reason").isNull()).join(
        users.select(F.col("id").alias("user_id"), F.col("status").alias("_init")), "user_id")
    is_set = F.col("action") == "set_status"
    keys = ["user_id"]
    set_value = F.when(is_set, F.col("status"))
    ok = scan(ok, keys, "seq", [Running("_cum", "sum", F.when(is_set, 0).otherwise(1)),
                                Running("_n_before", "sum", F.lit(1), inclusive=False),
                                Running("_setval", "last", set_value),
                                Running("_setval_prev", "last", set_value, inclusive=False)])
    set_cum = F.when(is_set, F.col("_cum"))
    ok = scan(ok, keys, "seq", [Running("_setcum", "last", set_cum),
                                Running("_setcum_prev", "last", set_cum, inclusive=False)])
    toggled = F.when(is_set, 0).otherwise(1)
    ok = materialize(ok)
    ok = ok.withColumn("_after", _status_after(F.col("_cum"), F.col("_setval"), F.col("_setcum"), F.col("_init")))
    ok = ok.withColumn("_before", F.when(F.col("_n_before") == 0, F.col("_init")).otherwise(
        _status_after(F.col("_cum") - toggled, F.col("_setval_prev"), F.col("_setcum_prev"), F.col("_init"))))
    changed = ok.where(~F.col("_after").eqNullSafe(F.col("_before"))).select("user_id", "seq", "ts")
    final = pick_row(ok.select("user_id", "seq", "_after"), ["user_id"], last=True).select("user_id", "_after")
    return final, changed, e.where(F.col("reason").isNotNull()).select(*events.columns, "reason")


def set_user_status(users: DataFrame, events: DataFrame) -> Applied:
    """Status sets and toggles in seq order per non-admin user."""
    final, changed, rejected = status_changes(users, events)
    final = final.withColumnRenamed("user_id", "id")
    stamp = pick_row(changed, ["user_id"], last=True).select(F.col("user_id").alias("id"), F.col("ts").alias("_ts"))
    j = users.join(final, "id", "left").join(stamp, "id", "left")
    table = j.select("id", "name", "email", "role",
                     F.when(F.col("_ts").isNotNull(), F.col("_after")).otherwise(F.col("status")).alias("status"),
                     "created_at", F.coalesce("_ts", "updated_at").alias("updated_at"))
    return Applied(table, rejected)


@dataclass
class UserDeletion:
    users: DataFrame
    saved_routes: DataFrame
    comments: DataFrame
    search_history: DataFrame
    rejected: DataFrame


def delete_users(users: DataFrame, events: DataFrame, saves: DataFrame, comments: DataFrame,
                 history: DataFrame) -> UserDeletion:
    """Admins delete non-admin users: their saves and comments go, their searches turn anonymous."""
    e = admin_checked(events.where(F.col("action") == "delete"), users)
    gone = e.where(F.col("reason").isNull()).select(F.col("user_id").alias("_gone")).distinct()
    def drop(df, c):
        return df.join(gone, df[c] == gone["_gone"], "left_anti")
    anon = history.where(F.col("user_id").isNull())
    named = history.where(F.col("user_id").isNotNull())
    named = (named.join(gone, named["user_id"] == gone["_gone"], "left")
             .withColumn("user_id", F.when(F.col("_gone").isNotNull(), F.lit(None).cast("bigint"))
                         .otherwise(F.col("user_id"))).drop("_gone"))
    return UserDeletion(drop(users, "id"), drop(saves, "user_id"), drop(comments, "user_id"),
                        anon.unionByName(named), e.where(F.col("reason").isNotNull()).select(*events.columns, "reason"))


# --- saves, comments, history ----------------------------------------------------------------

def _by_active(actions: DataFrame, users: DataFrame, actor: str, action: str) -> tuple[DataFrame, DataFrame]:
    a = actions.where(F.col("action") == action)
    act = active_users(users)
    ok = a.join(act, a[actor] == act["_actor"], "left_semi")
    bad = a.join(act, a[actor] == act["_actor"], "left_anti").withColumn("reason", F.lit("not an active user"))
    return ok, bad


def add_saves(saves: DataFrame, actions: DataFrame, users: DataFrame) -> Applied:
    """Saves by active users unless the pair exists (route ids ignoring case, trailing spaces)."""
    ok, bad = _by_active(actions, users, "user_id", "save")
    ok = ok.withColumn("_k", ci_key("route_id"))
    have = saves.select("user_id", ci_key("route_id").alias("_k")).distinct()
    fresh = ok.join(have, ["user_id", "_k"], "left_anti")
    first = pick_row(fresh, ["user_id", "_k"])
    dup = ok.join(first.select("seq"), "seq", "left_anti").withColumn("reason", F.lit("already saved"))
    new = number_rows(first, ["seq"], "id", start=max_or_zero(saves, "id")).select(
        "id", "user_id", "route_id", "from_location", "to_location", F.col("ts").alias("saved_at"))
    rejected = bad.unionByName(dup.drop("_k")).select(*actions.columns, "reason")
    return Applied(saves.unionByName(new), rejected)


def remove_saves(saves: DataFrame, actions: DataFrame, users: DataFrame) -> Applied:
    """Unsaves by active users remove matching pairs; absent pairs change nothing."""
    ok, bad = _by_active(actions, users, "user_id", "unsave")
    pairs = ok.select("user_id", ci_key("route_id").alias("_k")).distinct()
    table = (saves.withColumn("_k", ci_key("route_id")).join(pairs, ["user_id", "_k"], "left_anti")
             .select(*saves.columns))
    return Applied(table, bad.select(*actions.columns, "reason"))


def toggle_saves(saves: DataFrame, actions: DataFrame, users: DataFrame) -> Applied:
    """Each toggle flips whether the (user, route) pair is saved, starting from the snapshot."""
    ok, bad = _by_active(actions, users, "user_id", "toggle")
    ok = ok.withColumn("_k", ci_key("route_id"))
    s = saves.withColumn("_k", ci_key("route_id"))
    have = s.select("user_id", "_k").distinct().withColumn("_had", F.lit(True))
    row = F.struct(*[F.col(c) for c in ok.columns])
    per = (ok.groupBy("user_id", "_k").agg(F.count(F.lit(1)).alias("_n"), F.max_by(row, "seq").alias("_row"))
           .select("_n", "_row.*")
           .join(have, ["user_id", "_k"], "left")
           .withColumn("_had", F.coalesce("_had", F.lit(False))))
    flipped = per.where((F.col("_n") % 2) == 1)
    removed = flipped.where("_had").select("user_id", "_k")
    added = flipped.where(~F.col("_had"))
    readded = per.where(((F.col("_n") % 2) == 0) & F.col("_had"))
    gone = removed.unionByName(readded.select("user_id", "_k"))
    kept = s.join(gone, ["user_id", "_k"], "left_anti").select(*saves.columns)
    fresh = added.unionByName(readded)
    new = number_rows(fresh, ["seq"], "id", start=max_or_zero(saves, "id")).select(
        "id", "user_id", "route_id", "from_location", "to_location", F.col("ts").alias("saved_at"))
    return Applied(kept.unionByName(new), bad.select(*actions.columns, "reason"))


def add_comments(comments: DataFrame, actions: DataFrame, users: DataFrame) -> Applied:
    """Posts by active users: trimmed, non-blank text under the canonical route id, no rating."""
    ok, bad = _by_active(actions, users, "actor_id", "add")
    ok = ok.withColumn("_text", trim_space("comment"))
    blank = ok.where(F.col("_text").isNull() | (F.col("_text") == "")).withColumn("reason", F.lit("blank"))
    good = ok.where(F.col("_text").isNotNull() & (F.col("_text") != ""))
    new = number_rows(good, ["seq"], "id", start=max_or_zero(comments, "id")).select(
        "id", F.col("actor_id").alias("user_id"), canonical_route_id("route_id").alias("route_id"),
        F.col("_text").alias("comment"), F.lit(None).cast("int").alias("rating"), F.col("ts").alias("created_at"))
    rejected = bad.unionByName(blank.drop("_text")).select(*actions.columns, "reason")
    return Applied(comments.unionByName(new), rejected)


def delete_comments(comments: DataFrame, actions: DataFrame, users: DataFrame) -> Applied:
    """Deletes succeed for the comment's author or an admin; others are 'not found' or 'not allowed'."""
    d = actions.where(F.col("action") == "delete")
    c = comments.select(F.col("id").alias("comment_id"), F.col("user_id").alias("_author"))
    actors = users.select(F.col("id").alias("actor_id"), role_of().alias("_arole"))
    j = d.join(c, "comment_id", "left").join(actors, "actor_id", "left")
    j = j.withColumn("reason", first_reason(
        (F.col("_author").isNull(), "not found"),
        (F.col("_arole").isNull() | ((F.col("_author") != F.col("actor_id")) & (F.col("_arole") != "admin")),
         "not allowed")))
    done = j.where(F.col("reason").isNull()).select(F.col("comment_id").alias("id")).distinct()
    return Applied(comments.join(done, "id", "left_anti"),
                   j.where(F.col("reason").isNotNull()).select(*actions.columns, "reason"))


def delete_history(history: DataFrame, requests: DataFrame) -> Applied:
    """Own searches removed by id, or all of them when no id is given; anonymous ones stay."""
    one = requests.where(F.col("search_id").isNotNull()).select(
        F.col("search_id").alias("id"), F.col("actor_id").alias("user_id")).distinct()
    every = requests.where(F.col("search_id").isNull()).select(F.col("actor_id").alias("user_id")).distinct()
    h = history.distinct()
    named = h.where(F.col("user_id").isNotNull())
    kept = named.join(one, ["id", "user_id"], "left_anti").join(every, "user_id", "left_anti")
    table = h.where(F.col("user_id").isNull()).unionByName(kept)
    owned = h.select("id", "user_id").where(F.col("user_id").isNotNull())
    misses = (requests.where(F.col("search_id").isNotNull())
              .join(owned, (requests["search_id"] == owned["id"]) & (requests["actor_id"] == owned["user_id"]),
                    "left_anti").withColumn("reason", F.lit("not found")))
    return Applied(table, misses.select(*requests.columns, "reason"))
