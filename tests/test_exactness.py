"""Whole JSON values, whole reports and reach at every group size."""

import pytest
from pyspark.sql import functions as F
from routewise.operators.reach import route_reach
from tests.bruteforce import score


def test_reach_is_close_for_groups_of_every_size(spark):
    sizes = {"r1": 1, "r10": 10, "r999": 999, "r1001": 1001, "r100000": 100_000}
    log = None
    for route, n in sizes.items():
        part = spark.range(2 * n).select((F.col("id") % n).alias("user_id"), F.lit(route).alias("route_id"),
                                         F.timestamp_seconds(F.lit(1_750_000_000)).alias("searched_at"))
        log = part if log is None else log.union(part)
    for r in route_reach(log).collect():
        assert r.reach == pytest.approx(sizes[r.route_id], rel=0.05)


@pytest.mark.parametrize("typed, place, points", [
    ("sm town", "sm town", 100), ("sm", "sm town", 80), ("sm town plaza", "sm town", 80), ("old town", "town hall", 30),
    ("my old town", "town hall", 20), ("of it", "it of", 0), ("", "town", 80)])
def test_worked_scores(typed, place, points):
    assert score(typed, place) == points
