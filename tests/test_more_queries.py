"""Queries checked by exact statements, error bounds or failure on bad input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from routewise.jobs import analytics, analytics_sql as Q, warehouse
from routewise.operators import activity, catalog
from routewise.schemas import ROUTE_EDITS, SEARCH_HISTORY
from routewise.sources.tables import read_table, scan_table
from tests.oracle import assert_same


def test_usage_buckets(spark, sf001):
    assert_same(warehouse.usage_buckets(spark, sf001), Q.USAGE_BUCKETS_SQL, sf001)


def test_usage_buckets_on_odd_rows(spark, odd):
    assert_same(warehouse.usage_buckets(spark, odd), Q.USAGE_BUCKETS_SQL, odd)


def test_dimensions_without_keys(spark, sf001):
    dr = warehouse.dim_route(spark, sf001)
    assert dr.select("route_key").distinct().count() == dr.count() and dr.where("route_key <= 0").count() == 0
    assert_same(dr.select("route_id", "origin", "destination"), Q.DIM_ROUTE_LABELS_SQL, sf001)
    du = warehouse.dim_user(spark, sf001)
    assert du.select("user_key").distinct().count() == du.count()
    assert_same(du.select("user_id", "role"), Q.DIM_USER_ROLES_SQL, sf001)
    f = warehouse.fact_route_usage(spark, sf001)
    assert_same(f.select("date_key", "route_id", "user_id", "search_count", "save_count"),
                "SELECT date_key, route_id, user_id, search_count, save_count FROM ("
                + Q.REFRESH_WAREHOUSE_SQL + ")", sf001)


def test_reach_within_five_percent(spark, sf001):
    got = analytics.approx_route_reach(spark, sf001)
    h = read_table(spark, sf001, "search_history").where(
        "user_id IS NOT NULL AND route_id IS NOT NULL AND route_id <> ''")
    exact = (h.groupBy("route_id", F.date_format(F.to_date(F.col("searched_at")), "yyyy-MM").alias("month"))
             .agg(F.count_distinct("user_id").alias("n")))
    j = got.join(exact, ["route_id", "month"], "full")
    assert j.where("reach IS NULL OR n IS NULL").count() == 0
    assert j.where(F.abs(F.col("reach") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_date_keys_and_recency(spark):
    h = spark.createDataFrame([(1, None, "r", "A", "B", dt.datetime(2026, 6, 5, 23, 30, tzinfo=dt.timezone.utc)),
                               (2, None, "r", "A", "B", None),
                               (3, None, "r", "A", "B", dt.datetime(2031, 2, 1, tzinfo=dt.timezone.utc))],
                              SEARCH_HISTORY)
    got = {r.id: r for r in activity.date_keys(h).collect()}
    assert (got[1].date_key, got[1].display) == (20260605, "Jun 5, 2026")
    assert got[2].display == "-" and got[2].date_key is None
    assert got[3].date_key == 20310201
    rec = {r.id: r.recency for r in activity.activity_recency(h, "2026-06-06 00:00:00").collect()}
    assert rec[1] == "30m ago" and rec[3] == "just now"


def test_typed_scan_rejects_other_types(spark, tmp_path):
    bad = spark.createDataFrame([("x", 1)], "id string, user_id bigint")
    bad.write.parquet(str(tmp_path / "h"))
    with pytest.raises(Exception):
        scan_table(spark, str(tmp_path / "h"), "search_history").collect()


def test_scan_keeps_copies(spark, odd):
    df = read_table(spark, odd, "search_history")
    import pyarrow.parquet as pq
    assert df.count() == pq.ParquetFile(f"{odd}/search_history.parquet").metadata.num_rows


def test_assemble_itineraries(spark):
    step = ("  Ride ", "Jeep", " Pay ", " ", "  Stop ", "", None)
    blank = (" ", "bus", "Pay", None, None, None, None)
    rows = [(1, "create", [step, step]), (2, "update", [step, blank]), (3, "create", None), (4, "delete", None)]
    edits = spark.createDataFrame([(s, dt.datetime(2026, 1, 1), a, "r", "A", "B", None, None, None, None, st, None)
                                   for s, a, st in rows], ROUTE_EDITS)
    got = {r.seq: r for r in catalog.assemble_itineraries(edits).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].ok and [s.num for s in got[1].steps] == [1, 2]
    assert (got[1].steps[0].title, got[1].steps[0].signboard, got[1].steps[0].alightAt,
            got[1].steps[0].fare) == ("Ride", None, "Stop", None)
    assert not got[2].ok and got[2].steps is None
    assert got[3].ok and got[3].steps == []


def test_usage_dice_rated_rules(spark):
    from routewise.operators import olap, warehouse as W
    t0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    h = spark.createDataFrame([(i, i % 2 + 1, f"r{i % 3}", "A", "Mall", t0 + dt.timedelta(days=i)) for i in range(1, 40)],
                              SEARCH_HISTORY)
    s = spark.createDataFrame([], "id bigint, user_id bigint, route_id string, from_location string, "
                                  "to_location string, saved_at timestamp")
    u = spark.createDataFrame([], "id bigint, name string, email string, role string, status string, "
                                  "created_at timestamp, updated_at timestamp")
    star = W.build_star(spark, h, s, u, materialized=False)
    rated = olap.rated_facts(star, 1 + (F.col("date_key") + F.col("search_count")) % 5)
    got = {(r.year, r.month): (r.total_searches, r.avg_rating)
           for r in olap.usage_dice_rated(rated, "mall ", 6).collect()}
    facts = [r for r in olap.star_join(rated, destination="MALL", month=6).collect() if r.average_rating >= 4]
    want = {}
    for r in facts:
        n, ratings = want.get((r.year, r.month), (0, []))
        want[(r.year, r.month)] = (n + r.search_count, ratings + [float(r.average_rating)])
    assert got == {k: (n, sum(v) / len(v)) for k, (n, v) in want.items()}


def test_reach_sketch_path_on_large_groups(spark):
    from routewise.operators.reach import route_reach
    # Invented log: one route searched by 20,000 users in one month, each twice.
    t0 = F.lit(dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc))
    h = (spark.range(40000).select(F.col("id"), (F.col("id") % 20000).alias("user_id"),
                                   F.lit("busy").alias("route_id"), F.lit("A").alias("origin"),
                                   F.lit("B").alias("destination"), t0.alias("searched_at")))
    r = route_reach(h).collect()
    assert len(r) == 1 and r[0].month == "2026-03" and abs(r[0].reach - 20000) <= 0.05 * 20000


def test_dashboard_panels_equal_their_queries(spark, sf001):
    import json
    from routewise.jobs import accounts
    panels = {}
    for r in analytics.dashboard_refresh(spark, sf001).collect():
        panels.setdefault(r.panel, []).append((r.position, json.loads(r.payload)))
    assert set(panels) == {"summary", "most_searched", "top_destinations", "most_saved", "trend", "site_stats"}
    summary = analytics.search_summary(spark, sf001).first().asDict()
    assert panels["summary"] == [(1, summary)]
    top = [r.asDict() for r in analytics.most_searched(spark, sf001).collect()]
    assert [p for _, p in sorted(panels["most_searched"], key=lambda x: x[0])] == top
    stats = accounts.site_stats(spark, sf001).first().asDict()
    assert panels["site_stats"][0][1] == stats
