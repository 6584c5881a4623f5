"""Sign-ups, edits, status changes and deletions applied to the accounts in one order.

Whether an event is accepted depends on earlier ones: an email is taken while its holder
keeps it.  Roles never change and the first valid delete of a user always succeeds, so
only claims on emails depend on each other.  They are settled in rounds.  Every round
knows, for each claim, who holds the email for certain at that time and who may hold it
if open claims succeed: the first is enough to refuse, the absence of the second to
accept.  The earliest open claim is always settled, and an email that thousands try to
take is settled for all of them as soon as its holder is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.keys import max_or_zero, number_rows
from routewise.functions.scans import Running, last_value, scan
from routewise.functions.text import fold, is_blank, representative, trim_space
from routewise.operators.changes import (UserDeletion, admin_checked, delete_users, first_reason, pick_row,
                                         status_changes)
from routewise.session import materialize

START = -(1 << 62)


def _until(claims: DataFrame, moves: Column, out: str) -> DataFrame:
    """Add ``out``: the seq at which the claim's user next moves to another email, or is deleted."""
    earlier = Window.partitionBy("holder").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("holder").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.when(moves, F.col("key")), ignorenulls=True).over(earlier)
    # Moves to the email that the user has already are none; so the next two moves differ.
    c = claims.withColumn("_moves", moves & (before.isNull() | (before != F.col("key"))))
    following = F.last(F.when(F.col("_moves"), F.col("seq")), ignorenulls=True).over(later)
    c = c.withColumn("_move", F.when(F.col("_moves"), F.struct("key", "seq", following.alias("after"))))
    c = c.withColumn("_next", F.last("_move", ignorenulls=True).over(later))
    moved = F.when(F.col("_next.key") != F.col("key"), F.col("_next.seq")).otherwise(F.col("_next.after"))
    return c.withColumn(out, F.least(moved, "gone_at")).drop("_moves", "_move", "_next")


def _settle_round(claims: DataFrame) -> DataFrame:
    """Claims (key, holder, seq, gone_at, settled) without those refused; those that must succeed are settled."""
    c = _until(_until(claims, F.lit(True), "sure_end"), F.col("settled"), "last_end")
    sure = F.col("settled").cast("int")

    def step(at: Column, may_hold: int | Column, holds: int | Column) -> Column:
        return F.struct(at.alias("seq"), F.lit(may_hold).alias("may_hold"), F.lit(holds).alias("holds"))

    steps = F.array(step(F.col("seq"), 1, sure), step(F.col("last_end"), -1, 0), step(F.col("sure_end"), 0, -sure))
    changes = (c.select("key", "holder", F.explode(steps).alias("s")).select("key", "holder", "s.*")
               .where("seq IS NOT NULL").groupBy("key", "holder", "seq").agg(F.sum("may_hold").alias("may_hold"), F.sum("holds").alias("holds")))
    everyone = [Running("all_may", "sum", F.col("may_hold"), inclusive=False), Running("all_hold", "sum", F.col("holds"), inclusive=False)]
    own = [Running("own_may", "sum", F.col("may_hold"), inclusive=False), Running("own_hold", "sum", F.col("holds"), inclusive=False)]
    counted = scan(scan(changes, ["key"], "seq", everyone), ["key", "holder"], "seq", own)
    counted = counted.select("key", "holder", "seq", (F.col("all_may") > F.col("own_may")).alias("maybe_taken"),
                             (F.col("all_hold") > F.col("own_hold")).alias("taken"))
    return (claims.join(counted, ["key", "holder", "seq"]).where("settled OR NOT taken")
            .withColumn("settled", F.col("settled") | ~F.col("maybe_taken")).select(*claims.columns))


def settle_emails(users: DataFrame, claims: DataFrame) -> DataFrame:
    """The seq of every claim that succeeds.

    ``claims`` has seq, holder, email and gone_at (the seq of the user's deletion, if
    any); ``users`` has holder, email and gone_at of the accounts before all claims.
    """
    keys = materialize(representative(claims, "email", "key"))
    known = keys.select("key").distinct()
    held = (users.join(known, fold("email") == fold("key"))
            .select("key", "holder", F.lit(START).alias("seq"), "gone_at", F.lit(True).alias("settled")))
    state = materialize(held.unionByName(claims.join(keys, "email").select("key", "holder", "seq", "gone_at", F.lit(False).alias("settled"))))
    while not state.where("NOT settled").isEmpty():
        state = materialize(_settle_round(state))
    return state.where(F.col("seq") > START).select("seq")


def merge_accounts(users: DataFrame, events: DataFrame, saves: DataFrame, comments: DataFrame, history: DataFrame) -> UserDeletion:
    """The next accounts, and saves, comments and searches without their deleted users.

    Emails compare ignoring case, accents and trailing spaces.  Events by anyone but an
    admin, on admins, or on users that are unknown or deleted by then are rejected, as
    are blank names and emails and emails held by another user at that time.
    """
    e = admin_checked(events.where(F.col("action") != "signup"), users).select(*events.columns, "reason")
    gone = materialize(pick_row(e.where("reason IS NULL AND action = 'delete'"), ["user_id"]).select("user_id", F.col("seq").alias("gone_at")))
    e = e.join(gone, "user_id", "left").unionByName(
        events.where(F.col("action") == "signup").withColumns({"reason": F.lit(None).cast("string"), "gone_at": F.lit(None).cast("bigint")}))
    named = F.col("action").isin("signup", "edit")
    e = materialize(e.withColumn("reason", F.coalesce("reason", first_reason(
        (F.col("seq") > F.col("gone_at"), "unknown user"),
        (named & (is_blank("name") | is_blank("email")), "required"),
        (~F.col("action").isin("signup", "edit", "set_status", "toggle_status", "delete"), "unknown action")))))

    signup = F.col("action") == "signup"
    claims = e.where(named & F.col("reason").isNull()).select(
        "seq", F.when(signup, F.concat(F.lit("new "), "seq")).otherwise(F.col("user_id").cast("string")).alias("holder"),
        F.when(signup, F.lower(trim_space("email"))).otherwise(F.col("email")).alias("email"), "gone_at")
    before = users.join(gone, users["id"] == gone["user_id"], "left").select(F.col("id").cast("string").alias("holder"), "email", "gone_at")
    granted = settle_emails(before, claims).withColumn("_granted", F.lit(True))
    e = materialize(e.join(granted, "seq", "left").withColumn("reason", F.coalesce("reason", F.when(named & F.col("_granted").isNull(), F.lit("email taken")))))
    accepted = e.where("reason IS NULL")

    values = F.struct("name", "email")
    edits = last_value(accepted.where("action = 'edit'"), ["user_id"], "seq", values, "_old", inclusive=False)
    edits = edits.join(users.select(F.col("id").alias("user_id"), values.alias("_first")), "user_id")
    edited = edits.where(~values.eqNullSafe(F.coalesce("_old", "_first"))).select("user_id", "seq", "ts")
    final, switched, bad_status = status_changes(users, accepted.select(*events.columns))
    stamps = pick_row(edited.unionByName(switched), ["user_id"], last=True).select("user_id", F.col("ts").alias("_ts"))
    names = pick_row(accepted.where("action = 'edit'"), ["user_id"], last=True).select("user_id", values.alias("_new"))
    changed = names.join(final, "user_id", "full").join(stamps, "user_id", "left").withColumnRenamed("user_id", "id")
    rest = delete_users(users, accepted.where("action = 'delete'").select(*events.columns), saves, comments, history)
    stays = rest.users.join(changed, "id", "left").select(
        "id", *(F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in ("name", "email")), "role",
        F.when(F.col("_after").isNotNull(), F.col("_after")).otherwise(F.col("status")).alias("status"),
        "created_at", F.coalesce("_ts", "updated_at").alias("updated_at"))
    new = number_rows(accepted.where(signup), ["seq"], "id", start=max_or_zero(users, "id")).select(
        "id", trim_space("name").alias("name"), F.lower(trim_space("email")).alias("email"), F.lit("user").alias("role"),
        F.lit("active").alias("status"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    rejected = e.where("reason IS NOT NULL").select(*events.columns, "reason").unionByName(bad_status)
    return UserDeletion(stays.unionByName(new).select(*users.columns), rest.saved_routes, rest.comments, rest.search_history, rejected)
