"""Warehouse load: a hand-checked worked example and properties of refresh and merge."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from routewise.jobs.search import log_searches
from routewise.jobs.warehouse import warehouse_status
from routewise.operators import olap
from routewise.operators import warehouse as W
from routewise.operators.activity import site_stats, user_activity
from routewise.operators.catalog import locations, route_leaderboard
from routewise.plans import incremental, refresh, snapshots
from routewise.plans.warehouse_cache import star_for_inputs
from routewise.schemas import COMMENTS, ROUTES, SAVED_ROUTES, SEARCH_HISTORY, USERS
from routewise.sources.tables import read_table

# Invented catalogue: route letter -> (catalogue id, from, to, live counter).
ROUTES_X = {"T": (12, "Hill Rotonda", "North Mall", 5), "M": (16, "UNI EAST", "UNI MAIN", 19),
            "S": (17, "UNI EAST", "TOWN HUB", 13), "R": (18, "Robin Plaza", "Town Hub", 3),
            "K": (19, "Maple Grove", "Freedom Park", 1)}
# Activity per day and route: user -> (searches, saves); None is the anonymous user.
ACTIVITY = [
    ("2026-06-04", "M", {1: (0, 1)}), ("2026-06-04", "S", {1: (0, 1), 5: (0, 1)}),
    ("2026-06-05", "M", {None: (6, 0), 1: (1, 0), 5: (1, 1), 6: (0, 1)}),
    ("2026-06-05", "S", {None: (3, 0), 1: (4, 0), 6: (1, 0)}),
    ("2026-06-05", "T", {None: (4, 0), 5: (0, 1), 6: (0, 1)}),
    ("2026-06-07", "M", {1: (9, 0), 5: (1, 0), 8: (1, 0)}), ("2026-06-07", "S", {1: (3, 0)}),
    ("2026-06-07", "T", {1: (1, 0)}), ("2026-06-08", "S", {8: (1, 0)}), ("2026-06-09", "K", {8: (1, 0)}),
    ("2026-06-09", "R", {8: (3, 0)}), ("2026-06-09", "S", {None: (1, 0)}),
]


@pytest.fixture(scope="module")
def example(spark):
    searches, saves, sid, vid = [], [], 0, 0
    for day, r, entries in ACTIVITY:
        _, f, to, _ = ROUTES_X[r]
        ts = dt.datetime.fromisoformat(day + " 08:00:00").replace(tzinfo=dt.timezone.utc)
        for user, (n_search, n_save) in entries.items():
            for _ in range(n_search):
                sid += 1
                # One anonymous search of M, not the first, is a return trip.
                o, d = (to, f) if (r == "M" and user is None and sid == 12) else (f, to)
                searches.append((sid, user, r, o, d, ts))
            for _ in range(n_save):
                vid += 1
                saves.append((vid, user, r, f, to, ts))
    t0 = dt.datetime(2026, 1, 1)
    users = [(i, f"User {i}", f"user{i}@example.com", role, status, t0 + dt.timedelta(days=i), t0)
             for i, role, status in [(1, "admin", "active"), (3, "user", "active"), (5, "user", "active"),
                                     (6, "user", "active"), (7, "user", "restricted"), (8, "admin", "active")]]
    routes = [(i, r, f, to, None, None, None, None, None, t0, None, n) for r, (i, f, to, n) in ROUTES_X.items()]
    h = spark.createDataFrame(searches, SEARCH_HISTORY)
    s = spark.createDataFrame(saves, SAVED_ROUTES)
    u = spark.createDataFrame(users, USERS)
    star = W.build_star(spark, h, s, u)
    comments = spark.createDataFrame([(1, 1, "gone_route", "hi", None, t0)], COMMENTS)
    return dict(star=star, h=h, s=s, u=u, routes=spark.createDataFrame(routes, ROUTES), comments=comments)


def test_worked_example_counts(example):
    star = example["star"]
    assert star.facts.count() == 22 and star.dim_route.count() == 5 and star.dim_user.count() == 4
    tot = star.facts.agg(F.sum("search_count"), F.sum("save_count")).first()
    assert tuple(tot) == (41, 7)
    assert tuple(olap.search_summary(star, "2026-06-09").first()) == (41, 5, 41)
    assert [(r.route_id, r.total_searches) for r in olap.most_searched(star).collect()] == \
        [("M", 19), ("S", 13), ("T", 5), ("R", 3), ("K", 1)]
    assert [(r.destination, r.total_searches) for r in olap.top_destinations(star).collect()] == \
        [("UNI MAIN", 19), ("TOWN HUB", 16), ("North Mall", 5), ("Freedom Park", 1)]
    assert [(r.route_id, r.total_saves) for r in olap.most_saved(star).collect()] == \
        [("M", 3), ("S", 2), ("T", 2), ("K", 0), ("R", 0)]
    assert [(str(r.full_date), r.searches) for r in olap.search_trend(star, "2026-06-09").collect()] == \
        [("2026-06-04", 0), ("2026-06-05", 20), ("2026-06-07", 15), ("2026-06-08", 1), ("2026-06-09", 5)]
    pop = olap.route_popularity(star).collect()
    assert [(r.route_id, r.popularity_rank) for r in pop] == [("M", 1), ("S", 2), ("T", 3), ("R", 4), ("K", 5)]


def test_worked_example_olap(example):
    star = example["star"]
    roll = olap.usage_rollup(star).collect()
    assert len(roll) == 8
    assert all((r.total_searches, r.total_saves) == (41, 7) for r in roll if r.level != "day")
    assert olap.usage_slice(star, "town hub").count() == 9
    dice = [(r.origin, r.total_searches, r.total_saves) for r in olap.usage_dice(star, "Town Hub", 6).collect()]
    assert dice == [("UNI EAST", 13, 2), ("Robin Plaza", 3, 0)]
    assert sum(r.total_searches for r in olap.usage_dice(star).collect()) == 41
    assert olap.usage_dice(star, "").count() == olap.usage_dice(star).count() > len(dice)
    assert olap.route_usage_report(star).count() == 12


def test_rated_dice_merges_spellings(example):
    star = example["star"]
    # Every second route gets the origin and destination of all others in capitals, with a space behind.
    even = F.col("route_key") % 2 == 0
    star = dataclasses.replace(star, dim_route=star.dim_route.withColumns({
        "origin": F.when(even, "HUB ").otherwise("Hub"), "destination": F.when(even, "TOWN").otherwise("town")}))
    rated = olap.rated_facts(star, F.lit(5))
    rows = olap.star_join(rated).where("month = 6").collect()
    fold = lambda x: x.lower().rstrip()
    want = {}
    for r in rows:
        want.setdefault((fold(r.origin), fold(r.destination), r.year), []).append(r)
    got = {(fold(r.origin), fold(r.destination), r.year): r for r in olap.usage_dice_rated(rated, None, 6).collect()}
    assert got.keys() == want.keys()
    for key, facts in want.items():
        assert got[key].total_searches == sum(r.search_count for r in facts)


def test_worked_example_accounts_and_catalogue(example):
    stats = site_stats(example["u"], example["comments"], example["routes"]).first()
    assert tuple(stats) == (4, 3, 1, 1, 5)
    act = [(r.id, r.saved_count, r.comment_count) for r in user_activity(example["u"], example["s"],
                                                                         example["comments"]).collect()]
    assert act == [(7, 0, 0), (6, 2, 0), (5, 3, 0), (3, 0, 0)]
    assert [r.percent for r in route_leaderboard(example["routes"]).collect()] == [100, 68, 26, 16, 5]
    assert locations(example["routes"]).count() == 8


def test_labels_come_from_first_row(spark):
    t0 = dt.datetime(2026, 1, 1)
    h = spark.createDataFrame([(5, None, "x", "B", "A", t0), (6, 1, "X", "A", "B", t0),
                               (7, None, None, "Q r", "Z", t0)], SEARCH_HISTORY)
    s = spark.createDataFrame([(1, 1, "x ", "A", "B", t0)], SAVED_ROUTES)
    u = spark.createDataFrame([(1, "U", "u@example.com", None, None, t0, t0)], USERS)
    facts = W.facts_with_natural_keys(W.build_star(spark, h, s, u)).collect()
    x = [r for r in facts if r.route_id == "x"]
    assert {(r.origin, r.destination) for r in x} == {("B", "A")}          # reversed first search keeps swap
    assert sum(r.search_count for r in x) == 2 and sum(r.save_count for r in x) == 1
    assert {r.role for r in x if r.user_id == 1} == {"user"}
    assert [r.route_id for r in facts if r.route_id.startswith("Q")] == ["Q r_Z"]


def test_refresh_is_repeatable_and_audited(spark, tiny, tmp_path):
    h, s, u = (read_table(spark, tiny, t) for t in ("search_history", "saved_routes", "users"))
    root = str(tmp_path / "wh")
    a = refresh.refresh_warehouse(spark, h, s, u, root)
    first = refresh.published_facts(spark, root)
    keys1 = {r.route_id: r.route_key for r in refresh.star(spark, root).dim_route.collect()}
    b = refresh.refresh_warehouse(spark, h, s, u, root)
    second = refresh.published_facts(spark, root)
    assert a.success and b.success and first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    keys2 = {r.route_id: r.route_key for r in refresh.star(spark, root).dim_route.collect()}
    assert keys1 == keys2
    assert a.searches_read == h.select("id").distinct().count() and a.saves_read == s.count()
    assert a.facts_inserted <= a.buckets and b.facts_deleted == a.facts_inserted
    st = refresh.status(spark, root).first()
    assert st.success and st.facts_deleted == a.facts_inserted
    tot = first.agg(F.sum("search_count"), F.sum("save_count")).first()
    assert tuple(tot) == (a.searches_read, a.saves_read)


def test_failed_refresh_keeps_previous_snapshot(spark, tiny, tmp_path):
    h, s, u = (read_table(spark, tiny, t) for t in ("search_history", "saved_routes", "users"))
    root = str(tmp_path / "wh")
    assert refresh.refresh_warehouse(spark, h, s, u, root).success
    broken = h.withColumn("route_id", F.when(F.col("id") > 0, F.raise_error(F.lit("bad row"))).otherwise("x"))
    r = refresh.refresh_warehouse(spark, broken, s, u, root)
    assert not r.success and "bad row" in r.error
    assert snapshots.latest_version(spark, root) == 1
    assert refresh.published_facts(spark, root).count() > 0
    assert refresh.status(spark, root).first().success is False


def test_incremental_merge_equals_full_refresh(spark, tiny, tmp_path):
    h, s, u = (read_table(spark, tiny, t) for t in ("search_history", "saved_routes", "users"))
    cut = F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    root = str(tmp_path / "inc")
    refresh.refresh_warehouse(spark, h.where(F.col("searched_at") < cut), s.where(F.col("saved_at") < cut), u, root, keep_ids=True)
    incremental.merge_increment(spark, root, h.where(F.col("id") % 3 == 0), s.where(F.col("saved_at") >= cut), u)
    # The second increment repeats rows of the first load and of the first increment.
    incremental.merge_increment(spark, root, h.where((F.col("searched_at") >= cut) | (F.col("id") % 2 == 0)), s, u)
    cols = ["date_key", "route_id", "user_id", "search_count", "save_count"]
    inc = refresh.published_facts(spark, root).select(*cols)
    full = W.facts_with_natural_keys(W.build_star(spark, h, s, u)).select(*cols)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0
    assert snapshots.list_versions(spark, root) == [1, 2, 3]


def test_rollup_levels_add_up(spark, tiny):
    star = W.build_star(spark, *(read_table(spark, tiny, t) for t in ("search_history", "saved_routes", "users")))
    rows = olap.usage_rollup(star).collect()
    days = {}
    for r in rows:
        if r.level == "day":
            days.setdefault((r.year, r.month), 0)
            days[(r.year, r.month)] += r.total_searches
    months = {(r.year, r.month): r.total_searches for r in rows if r.level == "month"}
    assert days == months
    grand = [r.total_searches for r in rows if r.level == "grand_total"][0]
    assert grand == sum(r.total_searches for r in rows if r.level == "year")


def test_bucket_plan_combines_before_each_shuffle(spark, tiny):
    h, s = read_table(spark, tiny, "search_history"), read_table(spark, tiny, "saved_routes")
    plan = W.bucket_counts(W.activity(h, s))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    # The first shuffle carries the row id, so one hot bucket spreads over all tasks.
    assert any("id#" in e and "src#" in e for e in exchanges)
    assert plan.count("HashAggregate") == 4 and "SortAggregate" not in plan


def tables_with(spark, source, folder, more_searches=None):
    """A copy of the tables that the warehouse reads, with further searches."""
    for name in ("search_history", "saved_routes", "users"):
        rows = read_table(spark, source, name)
        if more_searches is not None and name == "search_history":
            rows = rows.unionByName(more_searches)
        rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_lasting_warehouse_keeps_keys_and_follows_its_tables(spark, tiny, tmp_path):
    tables = tables_with(spark, tiny, tmp_path)
    before = star_for_inputs(spark, tables)
    searches = before.facts.agg(F.sum("search_count")).first()[0]
    keys = {r.route_id: r.route_key for r in before.dim_route.collect()}
    assert star_for_inputs(spark, tables).dim_route.inputFiles() == before.dim_route.inputFiles()

    new = spark.createDataFrame([(10**9, None, "0-new", "A", "B", dt.datetime(2026, 5, 1))], SEARCH_HISTORY)
    tables_with(spark, tiny, tmp_path, new)
    stale = {r.source: r for r in warehouse_status(spark, tables).collect()}
    assert (stale["searches"].stale_dates, stale["searches"].fresh, stale["saves"].fresh) == (1, False, True)
    assert stale["searches"].first_stale_date == dt.date(2026, 5, 1) and stale["searches"].source_rows == searches + 1
    after = star_for_inputs(spark, tables)
    assert after.facts.agg(F.sum("search_count")).first()[0] == searches + 1
    now = {r.route_id: r.route_key for r in after.dim_route.collect()}
    assert set(now) - set(keys) == {"0-new"} and all(now[k] == v for k, v in keys.items())
    assert all(r.fresh and r.last_run_ok for r in warehouse_status(spark, tables).collect())


def test_status_without_any_refresh(spark, tiny, tmp_path):
    rows = warehouse_status(spark, tiny, str(tmp_path / "none")).collect()
    assert {(r.source, r.loaded_rows, r.last_run_ok, r.refreshed_at) for r in rows} == \
        {("searches", 0, None, None), ("saves", 0, None, None)}


def test_one_busy_date_is_written_by_several_tasks(spark, tmp_path):
    buckets = spark.range(20_000).select(F.lit(20260501).alias("date_key"), F.col("id").cast("string").alias("rid"), F.col("id").alias("user_id"))
    # Spark would merge partitions as small as these again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        refresh.write_partitioned(spark, buckets, str(tmp_path), "buckets")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(spark.read.parquet(str(tmp_path / "buckets")).inputFiles()) > 1


def test_search_log_is_read_once_for_its_roles(spark, tiny):
    h, u = read_table(spark, tiny, "search_history"), read_table(spark, tiny, "users")
    plan = W.extract_searches(h, u)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2


def test_logging_requests_twice_adds_them_once(spark, tiny, tmp_path):
    once = log_searches(spark, tiny, str(tmp_path / "log"))
    twice = log_searches(spark, tiny, str(tmp_path / "log"))
    stored = read_table(spark, tiny, "search_history").select("id").distinct().count()
    assert once.count() > stored and once.select("id").distinct().count() == once.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert snapshots.list_versions(spark, str(tmp_path / "log")) == [1, 2]


def test_buckets_for_a_write_by_month_take_two_shuffles(spark, tiny):
    acts = W.activity(read_table(spark, tiny, "search_history"), read_table(spark, tiny, "saved_routes"))
    ready = W.sorted_bucket_counts(acts)
    plan = ready._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "Exchange" in line]) == 2 and "SortAggregate" not in plan
    plain = W.bucket_counts(acts)
    assert ready.exceptAll(plain).count() == 0 and plain.exceptAll(ready).count() == 0


def test_roles_are_found_without_shuffling_facts_by_user(spark):
    t = dt.datetime(2025, 3, 3, 9, tzinfo=dt.timezone.utc)
    users = spark.createDataFrame([(1, "user"), (2, "admin"), (3, None)], "id bigint, role string")
    history = spark.createDataFrame([(i, u, "r", "a", "b", t) for i, u in enumerate([None, 1, 2, 3, 4])],
                                    "id bigint, user_id bigint, route_id string, origin string, destination string, searched_at timestamp")
    saves = spark.createDataFrame([], "id bigint, user_id bigint, route_id string, from_location string, to_location string, saved_at timestamp")
    facts = W.facts_with_natural_keys(W.build_star(spark, history, saves, users))
    assert {(r.user_id, r.role) for r in facts.collect()} == {(None, None), (1, "user"), (2, "admin"), (3, "user"), (4, "user")}
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "user_key" in line]
