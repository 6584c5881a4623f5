"""Spelling suggestions, related routes, trips with one change and returning users."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from routewise.jobs import engagement as E
from routewise.jobs import engagement_sql as Q
from routewise.operators import reach, suggestions
from routewise.schemas import ROUTES, SAVED_ROUTES, SEARCH_HISTORY, SEARCH_REQUESTS
from routewise.sources.tables import read_table
from tests.oracle import assert_same

NOW = dt.datetime(2025, 3, 3, 9, tzinfo=dt.timezone.utc)
CASES = [(E.place_suggestions, Q.PLACE_SUGGESTIONS_SQL), (E.related_routes, Q.RELATED_ROUTES_SQL), (E.transfer_trips, Q.TRANSFER_TRIPS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, odd, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
    assert_same(job(spark, odd), sql, odd)


def catalogue(spark, rows):
    """Routes from (origin, destination, duration)."""
    return spark.createDataFrame([(i, f"r{i}", a, b, d, None, None, None, None, NOW, None, 0) for i, (a, b, d) in enumerate(rows)], ROUTES)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_every_place_within_two_edits_is_suggested(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abc") for _ in range(draw.randint(1, 7)))
    places, typed = {word() for _ in range(12)} - {"a", "b", "c"}, [word() for _ in range(80)] + ["a" * 5000, "", "?!"]
    requests = spark.createDataFrame([(i, None, t, t.upper(), NOW) for i, t in enumerate(typed)], SEARCH_REQUESTS)
    found = suggestions.place_suggestions(requests.union(requests), catalogue(spark, [(p, p, None) for p in places]))
    free = {t for t in typed if t.isalpha() and not any(p in t or t in p for p in places)}
    want = {(t, p, edits(t, p), typed.count(t)) for t in free for p in places if edits(t, p) <= 2}
    assert want and {tuple(r) for r in found.collect()} == want


def test_a_link_without_a_duration_still_counts(spark):
    rows = [("A", "Hub", "10 mins"), ("hub ", "B", "5-20 mins"), ("Hub", "B", "20 mins"), ("C", "Hub", None), ("A", "D", None), ("D", "Hub", "1 hour"), ("A", "A", "1 min")]
    got = {tuple(r) for r in suggestions.transfer_trips(catalogue(spark, rows)).collect()}
    assert got == {("A", "B", "Hub", "r0", "r1", 30), ("B", "D", "Hub", "r1", "r5", 80)}
    assert suggestions.transfer_trips(catalogue(spark, rows).limit(0)).count() == 0


def test_repeated_and_return_saves_count_once(spark):
    saves = [(1, "r0"), (1, "r0_rev"), (1, "R1 "), (2, "r0"), (2, "r1"), (2, "r2"), (3, "r2"), (3, "gone"), (None, "r0")]
    df = spark.createDataFrame([(i, u, r, "A", "B", NOW) for i, (u, r) in enumerate(saves)], SAVED_ROUTES)
    got = {tuple(r) for r in suggestions.related_routes(df, catalogue(spark, [("A", "B", None)] * 3)).collect()}
    assert got == {("r0", "r1", 1, 2, 1.0), ("r1", "r0", 1, 2, 1.0)}


def test_returning_users_are_within_five_percent(spark, sf001):
    log = read_table(spark, sf001, "search_history").where("user_id IS NOT NULL AND route_id != ''")
    users = {}
    for r in log.select("route_id", F.date_format("searched_at", "yyyy-MM").alias("month"), "user_id").distinct().collect():
        users.setdefault((r.route_id, r.month), set()).add(r.user_id)
    got = {(r.route_id, r.month): r for r in E.route_loyalty(spark, sf001).collect()}
    assert got.keys() == users.keys()
    for (route, month), r in got.items():
        year, number = divmod(int(month[:4]) * 12 + int(month[5:]), 12)
        now, later = users[route, month], users.get((route, f"{year}-{number + 1:02d}"), set())
        assert abs(r.users - len(now)) <= 0.05 * len(now)
        assert abs(r.returning - len(now & later)) <= 0.05 * len(now & later)
        assert r.loyalty == r.returning / r.users


def test_months_are_added_without_the_earlier_log(spark, tmp_path):
    # 60,000 and 50,000 users, 30,000 of them in both months: more than a sketch holds exactly.
    def month(first, last, at):
        return spark.range(first, last).select(F.col("id"), F.col("id").alias("user_id"), F.lit("r").alias("route_id"), F.lit("A").alias("origin"),
                                               F.lit("B").alias("destination"), F.lit(at).cast("timestamp").alias("searched_at")).to(SEARCH_HISTORY)

    path = str(tmp_path / "visitors")
    december = month(0, 60_000, "2024-12-31 12:00:00")
    for part in (december.where("id < 40000"), december.where("id >= 20000"), month(30_000, 80_000, "2025-01-01 12:00:00")):
        reach.add_visitors(part, path)
    first, second = reach.route_loyalty(spark.read.parquet(path)).orderBy("month").collect()
    assert (first.month, second.month, second.returning) == ("2024-12", "2025-01", 0)
    assert first.users == pytest.approx(60_000, rel=0.05) and second.users == pytest.approx(50_000, rel=0.05)
    assert first.returning == pytest.approx(30_000, rel=0.05)
