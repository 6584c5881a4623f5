"""Chunked running values equal a plain sequential scan, also for one very hot key."""

import datetime as dt
import random
from routewise.operators import changes as X
from routewise.schemas import ACCOUNT_EVENTS, USERS


def _simulate(init, events):
    status, stamp = init, None
    for seq, action, value in events:
        new = value if action == "set_status" else ("restricted" if status == "active" else "active")
        if new != status:
            status, stamp = new, seq
    return status, stamp


def test_status_toggles_for_one_hot_user(spark):
    rnd = random.Random(5)
    t0 = dt.datetime(2026, 1, 1)
    users = spark.createDataFrame([(1, "Admin", "a@example.com", "admin", "active", t0, t0),
                                   (2, "Hot", "h@example.com", "user", "inactive", t0, t0),
                                   (3, "Cold", "c@example.com", None, None, t0, t0)], USERS)
    evs, seq = [], 0
    for target, n in ((2, 400), (3, 5)):
        for _ in range(n):
            seq += rnd.randint(1, 900)   # gaps spread the events over several chunks
            if rnd.random() < 0.3:
                evs.append((seq, "set_status", target, rnd.choice(["active", "restricted", "active"])))
            else:
                evs.append((seq, "toggle_status", target, None))
    df = spark.createDataFrame([(s, t0 + dt.timedelta(seconds=s), 1, a, u, None, None, v) for s, a, u, v in evs],
                               ACCOUNT_EVENTS)
    got = {r.id: (r.status, r.updated_at) for r in X.set_user_status(users, df).table.collect()}
    for uid, init in ((2, "inactive"), (3, None)):
        status, stamp = _simulate(init, [(s, a, v) for s, a, u, v in evs if u == uid])
        assert got[uid][0] == status
        assert got[uid][1] == (t0 + dt.timedelta(seconds=stamp) if stamp else t0)
