"""Retention, conversion, missing routes, unmet demand, the printed report and the database script."""

import datetime as dt
import re

import pytest

from routewise.jobs import analytics, analytics_sql, engagement as E, engagement_sql as Q
from routewise.operators import engagement
from routewise.schemas import ROUTES, SEARCH_REQUESTS
from tests.bruteforce import normalize, score
from tests.oracle import assert_same

CASES = [(E.user_retention, Q.USER_RETENTION_SQL, False), (E.search_to_save, Q.SEARCH_TO_SAVE_SQL, False),
         (E.dangling_routes, Q.DANGLING_ROUTES_SQL, False), (analytics.printed_report, analytics_sql.PRINTED_REPORT_SQL, True)]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, odd, job, sql, ordered):
    assert_same(job(spark, sf001), sql, sf001, ordered=ordered)
    assert_same(job(spark, odd), sql, odd, ordered=ordered)


def test_a_short_print_keeps_the_total(spark, odd):
    whole = analytics.printed_report(spark, odd).collect()
    assert analytics.printed_report(spark, odd, max_rows=3).collect() == whole[:3]
    assert whole[-1].row_number == whole[0].total_rows == len(whole) > 3


def test_unserved_pairs_fit_no_route_at_both_ends(spark):
    at = dt.datetime(2026, 5, 1)
    places = [("Cubao Station", "Makati"), ("Baguio", "Old Town Square"), ("Quiapo", "Pasay")]
    routes = spark.createDataFrame([(i, f"r{i}", a, b, *[None] * 5, at, None, 0) for i, (a, b) in enumerate(places)], ROUTES)
    typed = [("cubao", "makati"), ("MAKATI!", "cubao"), ("makati", "baguio"), ("Makati.", "Baguio"), ("nowhere", "else"),
             ("town fair and more", "baguio"), ("old fair", "quiapo"), ("", "makati"), (None, "pasay"), ("?", "pasay"), ("?", "nowhere")]
    rows = [(i, i % 2 or None, a, b, at) for i, (a, b) in enumerate(typed)]
    got = engagement.unserved_demand(spark.createDataFrame(rows + rows[:3], SEARCH_REQUESTS), routes).collect()

    ends = [tuple(map(normalize, p)) for p in places]
    ends += [(b, a) for a, b in ends]
    want = {}
    for _, user, a, b, _ in rows:
        if a and b:
            a, b = normalize(a), normalize(b)
            points = [(score(a, x), score(b, y)) for x, y in ends]
            if not any(min(p) >= 25 for p in points):
                n, users, _ = want.get((a, b), (0, set(), None))
                want[a, b] = n + 1, users | ({user} - {None}), max(map(sum, points)) / 2 >= 25
    assert {(r.from_norm, r.to_norm): (r.requests, r.users, r.half_answered) for r in got} == {k: (n, len(u), h) for k, (n, u, h) in want.items()}
    assert [(-r.requests, r.from_norm, r.to_norm) for r in got] == sorted((-r.requests, r.from_norm, r.to_norm) for r in got)
    assert {r.half_answered for r in got} == {True, False}
