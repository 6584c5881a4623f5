"""Queued changes on small invented snapshots (emails and names are made up for the tests)."""

import datetime as dt

from routewise.jobs import changes as change_jobs
from routewise.operators import changes as X
from routewise.plans import snapshots
from routewise.schemas import ACCOUNT_EVENTS, COMMENT_ACTIONS, COMMENTS, HISTORY_DELETES, ROUTE_EDITS, ROUTES, \
    SAVE_ACTIONS, SAVED_ROUTES, SEARCH_HISTORY, USERS
from routewise.sources.tables import read_table


def t(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)


def users(spark):
    rows = [(1, "Admin", "admin@example.com", "admin", "active"), (2, "Ann", "ann@example.com", "user", "active"),
            (3, "Bo", "Bo@Example.com", None, None), (4, "Cy", "cy@example.com", "user", "inactive"),
            (5, "Di", "di@example.com", "user", "restricted")]
    return spark.createDataFrame([(*r, t(0), t(0)) for r in rows], USERS)


def events(spark, rows):
    return spark.createDataFrame([(s, t(s), *r) for s, *r in rows], ACCOUNT_EVENTS)


def test_register_users(spark):
    ev = events(spark, [(1, None, "signup", None, " New ", " NEW@example.com ", None),
                        (2, None, "signup", None, "Again", "new@example.com", None),
                        (3, None, "signup", None, "Bo2", "bo@example.com", None),
                        (4, None, "signup", None, " ", "x@example.com", None)])
    out = X.register_users(users(spark), ev)
    new = out.table.where("id > 5").collect()
    assert [(r.name, r.email, r.status, r.role) for r in new] == [("New", "new@example.com", "active", "user")]
    assert new[0].id == 6
    assert sorted(r.seq for r in out.rejected.collect()) == [2, 3, 4]


def test_set_user_status_in_order(spark):
    ev = events(spark, [(1, 1, "toggle_status", 2, None, None, None),      # active -> restricted
                        (2, 1, "toggle_status", 2, None, None, None),      # -> active
                        (3, 1, "toggle_status", 2, None, None, None),      # -> restricted
                        (4, 1, "toggle_status", 3, None, None, None),      # NULL -> active
                        (5, 1, "set_status", 4, None, None, "restricted"),
                        (6, 1, "toggle_status", 4, None, None, None),      # restricted -> active
                        (7, 2, "set_status", 5, None, None, "active"),     # not an admin
                        (8, 1, "set_status", 5, None, None, "banned"),     # bad status
                        (9, 1, "toggle_status", 1, None, None, None),      # admin target
                        (10, 1, "set_status", 5, None, None, "restricted")])  # no change
    out = X.set_user_status(users(spark), ev)
    got = {r.id: (r.status, r.updated_at) for r in out.table.collect()}
    assert got[2] == ("restricted", t(3)) and got[3] == ("active", t(4)) and got[4] == ("active", t(6))
    assert got[5] == ("restricted", t(0)) and got[1] == ("active", t(0))
    assert sorted(r.seq for r in out.rejected.collect()) == [7, 8, 9]


def test_update_users_conflicts(spark):
    ev = events(spark, [(1, 1, "edit", 2, "Ann B", "ann.b@example.com", None),
                        (2, 1, "edit", 2, "Ann C", "annc@example.com", None),   # latest wins
                        (3, 1, "edit", 3, "Bo", "ADMIN@example.com ", None),     # held by user 1
                        (4, 1, "edit", 4, "Cy", "same@example.com", None),
                        (5, 1, "edit", 5, "Di", "same@example.com", None)])      # two targets, one email
    out = X.update_users(users(spark), ev)
    got = {r.id: (r.name, r.email, r.updated_at) for r in out.table.collect()}
    assert got[2] == ("Ann C", "annc@example.com", t(2)) and got[3] == ("Bo", "Bo@Example.com", t(0))
    assert got[4][1] == "cy@example.com" and got[5][1] == "di@example.com"
    assert {r.seq: r.reason for r in out.rejected.collect()} == {
        1: "superseded", 3: "email taken", 4: "email taken", 5: "email taken"}
    by_user = X.update_users(users(spark), events(spark, [(1, 2, "edit", 3, "Bo", "b@example.com", None)]))
    assert [r.reason for r in by_user.rejected.collect()] == ["not an admin"]


def saves(spark):
    rows = [(1, 2, "r1", "A", "B", t(0)), (2, 2, "r2_rev", "B", "A", t(0)), (3, 3, "r1", "A", "B", t(0))]
    return spark.createDataFrame(rows, SAVED_ROUTES)


def actions(spark, rows):
    return spark.createDataFrame([(s, t(s), a, u, r, "X", "Y") for s, a, u, r in rows], SAVE_ACTIONS)


def test_toggle_saves_parity(spark):
    acts = actions(spark, [(1, "toggle", 2, "R1 "), (2, "toggle", 2, "r3"), (3, "toggle", 2, "r3"),
                           (4, "toggle", 2, "r3"), (5, "toggle", 3, "r1"), (6, "toggle", 3, "r1"),
                           (7, "toggle", 4, "r9")])     # inactive user
    out = X.toggle_saves(saves(spark), acts, users(spark))
    got = {(r.user_id, r.route_id): r for r in out.table.collect()}
    assert (2, "r1") not in got and (2, "r2_rev") in got
    assert got[(2, "r3")].saved_at == t(4) and got[(2, "r3")].id > 3
    assert got[(3, "r1")].saved_at == t(6) and got[(3, "r1")].id > 3   # removed and added back
    assert (4, "r9") not in got


def test_add_and_remove_saves(spark):
    acts = actions(spark, [(1, "save", 2, "R1"), (2, "save", 2, "r4"), (3, "save", 2, "r4 "),
                           (4, "save", 5, "r5"), (5, "unsave", 2, "R2_REV"), (6, "unsave", 3, "zz")])
    added = X.add_saves(saves(spark), acts, users(spark))
    new = added.table.where("id > 3").collect()
    assert [(r.user_id, r.route_id, r.saved_at) for r in new] == [(2, "r4", t(2))]
    removed = X.remove_saves(saves(spark), acts, users(spark))
    assert sorted(r.id for r in removed.table.collect()) == [1, 3]


def test_comments(spark):
    comments = spark.createDataFrame([(1, 2, "r1", "hi", None, t(0)), (2, 3, "r1", "yo", None, t(0))], COMMENTS)
    acts = spark.createDataFrame([
        (1, t(1), 2, "add", None, "r1_rev", "  nice \n"), (2, t(2), 2, "add", None, "r1", " \t "),
        (3, t(3), 4, "add", None, "r1", "inactive"), (4, t(4), 2, "delete", 2, None, None),
        (5, t(5), 1, "delete", 2, None, None), (6, t(6), 3, "delete", 9, None, None)], COMMENT_ACTIONS)
    added = X.add_comments(comments, acts, users(spark)).table.where("id > 2").collect()
    assert [(r.route_id, r.comment, r.rating) for r in added] == [("r1", "nice", None)]
    deleted = X.delete_comments(comments, acts, users(spark))
    assert [r.id for r in deleted.table.collect()] == [1]
    assert {r.seq: r.reason for r in deleted.rejected.collect()} == {4: "not allowed", 6: "not found"}


def test_delete_history(spark):
    h = spark.createDataFrame([(1, 2, "r", "A", "B", t(0)), (1, 2, "r", "A", "B", t(0)), (2, 2, "r", "A", "B", t(0)),
                               (3, None, "r", "A", "B", t(0)), (4, 3, "r", "A", "B", t(0)),
                               (5, 3, "r", "A", "B", t(0))], SEARCH_HISTORY)
    req = spark.createDataFrame([(1, t(1), 2, 1), (2, t(2), 3, None), (3, t(3), 2, 3)], HISTORY_DELETES)
    out = X.delete_history(h, req).table
    assert sorted(r.id for r in out.collect()) == [2, 3]


def test_delete_users_cascade(spark):
    ev = events(spark, [(1, 1, "delete", 2, None, None, None), (2, 1, "delete", 1, None, None, None),
                        (3, 3, "delete", 5, None, None, None)])
    h = spark.createDataFrame([(1, 2, "r", "A", "B", t(0)), (2, None, "r", "A", "B", t(0))], SEARCH_HISTORY)
    comments = spark.createDataFrame([(1, 2, "r1", "hi", None, t(0))], COMMENTS)
    d = X.delete_users(users(spark), ev, saves(spark), comments, h)
    assert sorted(r.id for r in d.users.collect()) == [1, 3, 4, 5]
    assert sorted(r.id for r in d.saved_routes.collect()) == [3]
    assert d.comments.count() == 0
    assert sorted((r.id, r.user_id) for r in d.search_history.collect()) == [(1, None), (2, None)]
    assert sorted(r.seq for r in d.rejected.collect()) == [2, 3]


def route_rows(spark):
    rows = [(1, "a-b", "A", "B"), (2, "c-d", "C", "D")]
    return spark.createDataFrame([(i, r, f, to, None, None, None, "[]", "[]", t(0), None, 7) for i, r, f, to in rows],
                                 ROUTES)


def edits(spark, rows):
    step = [("Ride", "jeep", "Pay", None, None, None, None)]
    return spark.createDataFrame(
        [(s, t(s), a, r, f, to, None, " ₱5 ", None, "x, y", step, None) for s, a, r, f, to in rows], ROUTE_EDITS)


def test_catalog_merge_sequence(spark):
    e = edits(spark, [(1, "create", "A-B", "A", "B"),        # exists
                      (2, "delete", "a-b", None, None),
                      (3, "create", " a-b ", " A2 ", "B2"),  # re-created with a new id
                      (4, "update", "C-D", "C3", "D3"),
                      (5, "delete", "zz", None, None),       # unknown
                      (6, "create", "e-f", "E", "F"),
                      (7, "update", "e-f", "E7", "F7"),
                      (8, "create", "g-h", "", "H")])        # blank endpoint
    out = X.merge_catalog(route_rows(spark), e)
    got = {r.route_id: r for r in out.table.collect()}
    assert set(got) == {"a-b", "c-d", "e-f"}
    assert got["a-b"].id > 2 and got["a-b"].from_location == "A2" and got["a-b"].search_count == 0
    assert got["c-d"].id == 2 and got["c-d"].from_location == "C3" and got["c-d"].search_count == 7
    assert got["e-f"].from_location == "E7" and got["e-f"].created_at == t(6)
    assert sorted(r.seq for r in out.rejected.collect()) == [1, 5, 8]


def test_insert_update_delete_routes(spark):
    e = edits(spark, [(1, "create", "A-B ", "A", "B"), (2, "create", "n1", " N ", "M"), (3, "create", "N1", "x", "y"),
                      (4, "update", "c-d", "C4", "D4"), (5, "update", "C-D", "C5", "D5"), (6, "update", "zz", "Z", "Z"),
                      (7, "delete", "A-B ", None, None), (8, "delete", "qq", None, None)])
    ins = X.insert_routes(route_rows(spark), e)
    new = ins.table.where("id > 2").collect()
    assert [(r.route_id, r.from_location, r.tags, r.fare) for r in new] == [("n1", "N", '["x","y"]', "₱5")]
    assert sorted(r.seq for r in ins.rejected.collect()) == [1, 3]
    upd = {r.id: r for r in X.update_routes(route_rows(spark), e).table.collect()}
    assert upd[2].from_location == "C5" and upd[2].search_count == 7 and upd[1].from_location == "A"
    dele = X.delete_routes(route_rows(spark), e)
    assert [r.id for r in dele.table.collect()] == [2]
    assert [r.seq for r in dele.rejected.collect()] == [8]


def test_first_snapshot_points_to_the_input(spark, tiny, tmp_path):
    root = str(tmp_path / "log")
    after = change_jobs.delete_history(spark, tiny, root)
    before = snapshots.read(spark, root, "search_history", 1)
    assert all(f.startswith(f"file://{tiny}/") for f in before.inputFiles())
    assert before.count() == read_table(spark, tiny, "search_history").count() > after.count()
    assert snapshots.list_versions(spark, root) == [1, 2]
