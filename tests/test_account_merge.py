import datetime as dt
import random

from routewise.operators.account_merge import merge_accounts
from routewise.schemas import ACCOUNT_EVENTS, COMMENTS, SAVED_ROUTES, SEARCH_HISTORY, USERS


def t(seq):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=seq)


def folded(email):
    return email.lower().replace("é", "e").rstrip(" ")


def replay(users, events):
    """The rules applied to one event after the other; ids of new users are left out."""
    given = {u[0]: dict(zip(("id", "name", "email", "role", "status", "created_at", "updated_at"), u)) for u in users}
    table, new, rejected = {i: dict(u) for i, u in given.items()}, [], set()
    for seq, ts, actor, action, target, name, email, status in events:
        def taken(but=None):
            return any(folded(u["email"]) == folded(email) for u in [*table.values(), *new] if u is not but)

        blank = not (name or "").strip() or not (email or "").strip()
        if action == "signup":
            email = (email or "").strip().lower()
            if blank or taken():
                rejected.add(seq)
            else:
                new.append(dict(id=None, name=name.strip(), email=email, role="user", status="active", created_at=ts, updated_at=ts))
            continue
        user = table.get(target)
        if given.get(actor, {}).get("role") != "admin" or user is None or user["role"] == "admin":
            rejected.add(seq)
            continue
        old = dict(user)
        if action == "edit":
            if blank or taken(user):
                rejected.add(seq)
            else:
                user |= dict(name=name, email=email)
        elif action == "set_status":
            if status in ("active", "restricted"):
                user["status"] = status
            else:
                rejected.add(seq)
        elif action == "toggle_status":
            user["status"] = "restricted" if user["status"] == "active" else "active"
        else:
            del table[target]
        if user != old:
            user["updated_at"] = ts
    return [tuple(u.values()) for u in table.values()] + [tuple(u.values()) for u in new], rejected


def random_events(rng, count, emails, ids):
    rows = []
    for seq in rng.sample(range(5 * count), count):
        action = rng.choices(["signup", "edit", "set_status", "toggle_status", "delete"], [4, 8, 1, 1, 1])[0]
        named = action in ("signup", "edit")
        rows.append((seq, t(seq), rng.choice([1, 1, 1, 1, 2, 99]) if action != "signup" else None, action,
                     None if action == "signup" else rng.choice(ids), rng.choice(["Ann", " Bo ", "Cy", " "] if named else [None]),
                     rng.choice(emails) if named else None, rng.choice(["active", "restricted", "x", None]) if action == "set_status" else None))
    return rows


def merged(spark, users, events):
    saves = [(i, u[0], "r", "A", "B", t(0)) for i, u in enumerate(users)]
    comments = [(i, u[0], "r", "hi", None, t(0)) for i, u in enumerate(users)]
    searches = [(i, u[0], "r", "A", "B", t(0)) for i, u in enumerate(users)] + [(99, None, "r", "A", "B", t(0))]
    return merge_accounts(spark.createDataFrame(users, USERS), spark.createDataFrame(events, ACCOUNT_EVENTS).repartition(3),
                          spark.createDataFrame(saves, SAVED_ROUTES), spark.createDataFrame(comments, COMMENTS), spark.createDataFrame(searches, SEARCH_HISTORY))


def check(spark, users, events):
    want, rejected = replay(users, sorted(events))
    out = merged(spark, users, events)
    rows = out.users.collect()
    given = {u[0] for u in users}
    assert len({r.id for r in rows}) == len(rows) and all(r.id in given or r.id > max(given) for r in rows)
    order = lambda rows: sorted(rows, key=str)
    assert order((r.id if r.id in given else None, *r[1:]) for r in rows) == order(want)
    assert sorted(r.seq for r in out.rejected.collect()) == sorted(rejected)
    left = {u[0] for u in want if u[0]}
    assert {r.user_id for r in out.saved_routes.collect()} == {r.user_id for r in out.comments.collect()} == left
    assert {r.user_id for r in out.search_history.collect()} == left | {None} and out.search_history.count() == len(users) + 1


def test_equals_a_serial_replay(spark):
    emails = ["a@x", "A@x ", "á@x", "é@x", "e@x", "b@x", "c@x", "d@x", " B@X", "", None]
    start = ["a@x", "admin@x", "c@x", "é@x", "f@x", "g@x", "h@x"]
    users = [(i, f"U{i}", e, "admin" if i in (1, 3) else (None if i == 4 else "user"), rng_status, t(-9), t(-9))
             for i, (e, rng_status) in enumerate(zip(start, ["active", None, "inactive", "restricted", "active", "active", "active"]), 1)]
    users = [u[:2] + (u[2].replace("á", "a"),) + u[3:] for u in users]
    emails = [e.replace("á", "a") if e else e for e in emails]
    for seed in range(2):
        check(spark, users, random_events(random.Random(seed), 160, emails, [1, 2, 3, 4, 5, 6, 7, 50]))


def test_one_email_that_many_want(spark, monkeypatch):
    rounds = []
    import routewise.operators.account_merge as merge
    settle = merge._settle_round
    monkeypatch.setattr(merge, "_settle_round", lambda c: rounds.append(1) or settle(c))
    users = [(1, "Ad", "ad@x", "admin", "active", t(0), t(0)), (2, "Ann", "hot@x", "user", "active", t(0), t(0))]
    events = [(i, t(i), None, "signup", None, "N", "HOT@x", None) for i in range(1, 400)]
    events += [(400, t(400), 1, "edit", 2, "Ann", "cold@x", None)] + [(i, t(i), None, "signup", None, "N", "hot@x", None) for i in range(401, 900)]
    check(spark, users, events)
    assert len(rounds) <= 4


def test_no_events(spark):
    users = [(1, "Ad", "ad@x", "admin", "active", t(0), t(0))]
    assert [tuple(r) for r in merged(spark, users, []).users.collect()] == users
