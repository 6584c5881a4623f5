"""Text, JSON and itinerary rules of the catalogue on small invented rows."""

import datetime as dt
import json
from routewise.functions.text import canonical_route_id, normalize_location, route_slug
from routewise.jobs import catalog
from routewise.operators import catalog as C
from routewise.schemas import ROUTES
from routewise.sources.tables import read_table
from tests.bruteforce import normalize

T0 = dt.datetime(2025, 1, 1)
STEP = {"num": 1, "title": "Ride", "transport": "Jeep, Baby_Bus,", "instruction": "Pay", "mapQuery": "Pede+Campus%21"}
STEPS = json.dumps([STEP, {**STEP, "num": 2, "title": "Walk", "transport": " walk", "mapQuery": None,
                           "mapEmbed": "https://maps.example.com/embed?pb=1", "extra": "dropped"}])


def routes(spark, rows):
    full = [(i, rid, f, t, None, None, None, tags, steps, T0, None, sc) for i, rid, f, t, tags, steps, sc in rows]
    return spark.createDataFrame(full, ROUTES)


def test_parse_rules(spark):
    df = routes(spark, [
        (1, "a", "A", "B", '["x", "y"]', STEPS, 0),
        (2, "b", "A", "B", '["x",', STEPS, 0),          # malformed tags empty both
        (3, "c", "A", "B", "null", None, 0),             # JSON null and NULL stay NULL
        (4, "d", "A", "B", None, "[{", 0),              # malformed steps
    ])
    got = {r.id: r for r in C.parse_itineraries(df).collect()}
    assert got[1].tags == ["x", "y"] and len(got[1].steps) == 2 and not got[1].malformed
    assert got[1].steps[1].mapEmbed.startswith("https://") and got[1].steps[1].mapQuery is None
    assert got[2].tags == [] and got[2].steps == [] and got[2].malformed
    assert got[3].tags is None and got[3].steps is None and not got[3].malformed
    assert got[4].tags == [] and got[4].steps == [] and got[4].malformed
    counts = {r.id: r.step_count for r in C.list_routes(df).collect()}
    assert counts == {1: 2, 2: 0, 3: 0, 4: 0}


def test_transport_modes(spark):
    df = routes(spark, [(1, "a", "A", "B", None, STEPS, 0)])
    rows = [(r.step_position, r.mode_position, r.mode, r.is_primary, r.family, r.label)
            for r in C.transport_modes(df).orderBy("step_position", "mode_position").collect()]
    assert rows == [(1, 1, "jeep", True, "jeep", "JEEP"), (1, 2, "baby_bus", False, "bus", "BABY BUS"),
                    (2, 1, "walk", True, "walk", "WALK")]


def test_map_links(spark):
    df = routes(spark, [(1, "a", "A", "B", None, STEPS, 0)])
    rows = C.map_links(df).orderBy("position").collect()
    assert (rows[0].kind, rows[0].label) == ("search", "Pede Campus!")
    assert rows[0].url.endswith("query=Pede+Campus%21")
    assert (rows[1].kind, rows[1].label) == ("embed", None)


def test_text_rules(spark):
    df = spark.createDataFrame([("Dasmariñas (Bayan)", "a_rev_rev", "Naic (Poblacion)", "SM Molino"),
                                ("  Tab\tHere　", "x_REV", "A", "B"),
                                ("???", "y_rev\n", "  A ", "B!")], "t string, r string, f string, d string")
    rows = df.select(normalize_location("t").alias("n"), canonical_route_id("r").alias("c"),
                     route_slug("f", "d").alias("s")).collect()
    assert [r.n for r in rows] == ["dasmarias bayan", "tab\there", ""]
    assert [r.c for r in rows] == ["a_rev", "x_REV", "y_rev\n"]
    assert rows[0].s == "naic-poblacion-_sm-molino" and rows[2].s == "a-_b"


def test_leaderboard_and_popular(spark):
    df = routes(spark, [(i, f"r{i}", "A", "B", None, None, sc) for i, sc in
                        [(1, 19), (2, 13), (3, 5), (4, 3), (5, 1), (6, 0), (7, 13)]])
    lb = C.route_leaderboard(df, 5).collect()
    assert [r.route_id for r in lb] == ["r1", "r2", "r7", "r3", "r4"]
    assert [r.percent for r in lb] == [100, 68, 68, 26, 16]
    assert [r.id for r in C.popular_routes(df).collect()] == [1, 2, 7, 3]
    zero = routes(spark, [(1, "z", "A", "B", None, None, 0)])
    assert C.route_leaderboard(zero).collect()[0].percent == 4


def test_locations_merge_case_accents_and_trailing_spaces(spark):
    df = routes(spark, [(1, "a", "SM Tanza", "SM TANZA ", None, None, 0), (2, "b", "Dasmariñas", "dasmarinas", None, None, 0)])
    assert [r.location for r in C.locations(df).collect()] == ["Dasmariñas", "SM TANZA "]


def test_validate_rows(spark):
    long_id = "x" * 51
    df = routes(spark, [(1, "a", "A", "B", None, None, 0), (2, "A ", "A", "B", None, None, 0),
                        (3, "c", " ", "B", None, None, 0), (4, long_id, "A", "B", None, None, 0),
                        (5, "e", "A", "B", "[", None, 0)])
    got = {r.id: r.reason for r in C.validate_rows(df).collect()}
    assert got == {1: None, 2: "duplicate", 3: "required", 4: "length", 5: "json"}
    # Route ids that differ in case, accents or trailing spaces are the same one.
    acc, rej = C.ingest_split(df.union(routes(spark, [(6, "É", "A", "B", None, None, 0)])))
    assert sorted(r.id for r in acc.collect()) == [1, 5]
    assert acc.where("id = 5").collect()[0].tags == []
    assert sorted(r.id for r in rej.collect()) == [2, 3, 4, 6]


def test_normalisation_equals_rule_on_random_text(spark):
    import random
    from tests.bruteforce import normalize
    rnd = random.Random(11)
    # Made-up strings mixing ASCII, accents, the Kelvin sign, a dotted capital I and Unicode spaces.
    alphabet = list("abcXYZ019 -_.,!?()") + ["é", "Ñ", "ü", "K", "İ", " ", "　", "﻿",
                                             "\t", "\n", " ", "​", "ß", "Σ"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 25))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.n for r in df.select("i", normalize_location("t").alias("n")).collect()}
    assert got == {i: normalize(t) for i, t in enumerate(texts)}


def test_hidden_routes_share_both_ends_with_an_earlier_one(spark, sf001, odd):
    for folder in (sf001, odd):
        routes = read_table(spark, folder, "routes").select("id", "route_id", "from_location", "to_location").orderBy("id").collect()
        first, want = {}, set()
        for id_, route_id, a, b in routes:
            a, b = normalize(a), normalize(b)
            shown = first.setdefault(frozenset((a, b)), (id_, route_id, a))
            if shown[0] != id_:
                want.add((id_, route_id, shown[0], shown[1], shown[2] != a))
        assert {tuple(r) for r in catalog.hidden_routes(spark, folder).collect()} == want
