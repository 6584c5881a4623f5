"""Changes between warehouse versions equal a full comparison of their facts."""

from pyspark.sql import functions as F

from routewise.plans import differences, incremental, refresh, snapshots
from routewise.sources.tables import read_table


def facts(spark, root, version):
    return {(r.date_key, r.route_id.lower().rstrip(), r.user_id): (r.route_id, r.search_count, r.save_count)
            for r in refresh.published_facts(spark, root, version).collect()}


def expected(old, new):
    rows = set()
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a is None or b is None or a[1:] != b[1:]:
            kind = "added" if a is None else "removed" if b is None else "changed"
            (_, s, v), (_, t, w) = a or (0, 0, 0), b or (0, 0, 0)
            rows.add((kind, key[0], (b or a)[0], key[2], s, t, v, w))
    return rows


def test_changes_equal_a_full_comparison(spark, tiny, tmp_path):
    history, saves, users = (read_table(spark, tiny, t) for t in ("search_history", "saved_routes", "users"))
    root, other = str(tmp_path / "one"), str(tmp_path / "other")
    late = F.col("searched_at") >= F.lit("2026-05-20").cast("timestamp")
    assert refresh.refresh_warehouse(spark, history.where(~late), saves, users, root, keep_ids=True).success
    incremental.merge_increment(spark, root, history.where(late), saves.limit(0), users)
    first, second = (snapshots.version_path(root, v) for v in (1, 2))
    got = differences.fact_changes(spark, first, second)
    assert {tuple(r) for r in got.collect()} == expected(facts(spark, root, 1), facts(spark, root, 2))
    # Only the merged months are read.
    merged = {r.year_month for r in differences.differing_months(spark, first, second).collect()}
    assert merged == {r.m for r in history.where(late).select((F.year("searched_at") * 100 + F.month("searched_at")).alias("m")).distinct().collect()}
    assert differences.fact_changes(spark, second, second).count() == 0

    # A warehouse of its own numbers its routes anew; here it also lacks a part of the log and spells one way only.
    fewer = history.where("id % 5 != 0").withColumn("route_id", F.upper("route_id"))
    assert refresh.refresh_warehouse(spark, fewer, saves.where("id % 3 != 0"), users, other).success
    got = {tuple(r) for r in differences.fact_changes(spark, second, snapshots.version_path(other, 1)).collect()}
    assert got == expected(facts(spark, root, 2), facts(spark, other, 1))
    assert {r[0] for r in got} == {"removed", "changed"}
