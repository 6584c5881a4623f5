import datetime as dt
import random

from routewise.operators.catalog_history import routes_as_of
from routewise.schemas import ROUTE_EDITS, ROUTES, SEARCH_HISTORY

START = dt.datetime(2025, 1, 1)


def at(hour):
    return START + dt.timedelta(hours=hour)


def test_equals_a_lookup_in_all_earlier_edits(spark):
    rng = random.Random(7)
    step, lacking = [("Ride", "jeep", "Pay", None, None, None, None)], [("Ride", "jeep", " ", None, None, None, None)]
    routes = [(i, r, f"{r} from ", "To", None, "₱1", None, None, None, at(900), None, 0) for i, r in enumerate(["A-b", "c-d", "hot"], 1)]
    edits = []
    for seq in range(120):
        action = rng.choice(["create", "update", "update", "delete"])
        ends = (None, None) if action == "delete" else rng.choice([(f" F{seq} ", "T"), (f"F{seq}", "T"), (" ", "T"), ("F", None)])
        edits.append((seq, at(rng.randrange(400)), action, rng.choice(["a-B", "C-D", "hot", "HOT ", "new"]), *ends, None, rng.choice([None, " ₱5 "]), None, None,
                      rng.choice([step, step, lacking, None]), None))
    searches = [(i, 1, rng.choice(["a-b", "C-d", "hot", "hot", "hot", "new", "unknown", "", None]), "x", "y", at(rng.randrange(-20, 420))) for i in range(400)]

    exists, accepted = {r[1].lower() for r in routes}, []
    for e in edits:
        key, whole = e[3].strip().lower(), bool((e[4] or "").strip() and (e[5] or "").strip())
        if e[2] == "create":
            ok = key not in exists and whole and e[10] != lacking
        else:
            ok = key in exists and (e[2] == "delete" or whole)
        if ok:
            accepted.append((key, e))
            (exists.discard if e[2] == "delete" else exists.add)(key)
    want = set()
    for i, _, route, _, _, ts in searches:
        if route:
            last = max((e for key, e in accepted if key == route.lower() and e[1] <= ts), default=None, key=lambda e: e[0])
            given = next((r for r in routes if r[1].lower() == route.lower()), None)
            if last:
                state = (False, last[0], None, None, None) if last[2] == "delete" else (True, last[0], last[4].strip(), last[5].strip(), (last[7] or "").strip() or None)
            else:
                state = (True, None, given[2], given[3], given[5]) if given else (False, None, None, None, None)
            want.add((i, route, *state))
    assert len({w[3] for w in want}) > 5
    got = routes_as_of(spark.createDataFrame(searches + searches[:30], SEARCH_HISTORY), spark.createDataFrame(routes, ROUTES), spark.createDataFrame(edits, ROUTE_EDITS)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
