"""Free-text route matching: typed origin and destination to the best catalogue route.

Scoring (on normalised text q against a normalised place t): 100 when
equal; 80 when either contains the other; otherwise 60 * hits / tokens,
where tokens are q split on single spaces (empty ones count) and a hit is a
token of 3+ characters found inside t.  A route scores the mean of its two
endpoint scores, forward and reversed; the highest wins, ties to the lowest
route id and then forward; at least ``min_score`` is needed.

Plan (exact, no cross product)
------------------------------
1. Every (text, place) pair scoring above zero is found by an equi-join:
   * t contains q: q equals one of t's substrings (a place-substring index,
     catalogue-sized);
   * q contains t: q holds the place's rarest trigram (then checked), or the
     place has fewer than 3 characters and equals one of q's 1- or 2-grams;
   * a token of q (3+ chars) is inside t: the token equals a substring of t.
2. Words such as "terminal" are in so many places that their pairs would
   outgrow the input.  Places are therefore grouped by the common words they
   share with a text, which is scored once per group; only places that it fits by a
   rarer word, or by containing them, are scored one by one (``text_fits``).
3. Directed edges: each route forward (from -> to) and reversed (to -> from).
   Each counts for its two places, their groups and "anywhere"; of all edges
   between two of these only the lowest (id, reversed) can win (``links``).
4. Per distinct (from text, to text) pair, the best groups of both texts are
   looked up first, once for all texts with the same best groups.  Pairs without an edge between those try the others that
   score at least as much as a route fitting the better end alone.
5. Best candidate per pair by (score desc, id, reversed), then the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.dates import utc_date
from routewise.functions.text import normalize_location
from routewise.operators.warehouse import join_users
from routewise.session import materialize

MIN_SCORE = 25.0


def score(q: Column, t: Column) -> Column:
    """Similarity of normalised text ``q`` to normalised place ``t``."""
    tokens = F.split(q, " ", -1)
    hits = F.size(F.filter(tokens, lambda w: (F.length(w) >= 3) & F.contains(t, w)))
    return (F.when(q == t, F.lit(100.0))
            .when(F.contains(t, q) | F.contains(q, t), F.lit(80.0))
            .otherwise(hits / F.size(tokens) * F.lit(60.0)))


def _substrings(df: DataFrame, text: str) -> DataFrame:
    """(text, sub) for every non-empty substring of ``text``."""
    n = F.length(text)
    ls = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    x = df.select(text, F.explode(ls).alias("_l"))
    starts = F.sequence(F.lit(1), F.length(text) - F.col("_l") + 1)
    return (x.select(text, "_l", F.explode(starts).alias("_i"))
            .select(text, F.substring(text, F.col("_i"), F.col("_l")).alias("sub")))


def _grams(df: DataFrame, text: str, n: int) -> DataFrame:
    """Distinct (text, g) for the substrings of length ``n`` of ``text``."""
    starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)) \
        .otherwise(F.array().cast("array<int>"))
    return (df.select(text, F.explode(starts).alias("_i"))
            .select(text, F.substring(text, F.col("_i"), n).alias("g")).distinct())


def place_index(places: DataFrame) -> DataFrame:
    """(t, sub): every substring of every normalised place, the empty one included."""
    t = places.select("t").distinct()
    return _substrings(t, "t").unionByName(t.select("t", F.lit("").alias("sub"))).distinct()


def place_anchors(places: DataFrame) -> DataFrame:
    """(t, g): for each place of 3+ characters, its trigram shared by the fewest places.

    A text containing the place contains this trigram, so joining texts to
    places on it finds every containment while fanning out least.
    """
    tri = _grams(places.select("t").distinct(), "t", 3)
    freq = tri.groupBy("g").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("t").orderBy("_n", "g")
    return (tri.join(freq, "g").withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("t", "g"))


@dataclass
class CatalogIndex:
    """Catalogue-side structures of the matcher, built once per catalogue.

    ``edges`` are the directed routes, ``places`` the distinct normalised
    place names, ``substrings`` every substring of every place and
    ``anchors`` each place's rarest trigram.  All are catalogue-sized.
    """
    edges: DataFrame
    places: DataFrame
    substrings: DataFrame
    anchors: DataFrame

    @staticmethod
    def build(routes: DataFrame, keep=None) -> "CatalogIndex":
        """Index ``routes``; ``keep`` (e.g. a checkpoint) materializes each part."""
        keep = keep or (lambda df: df)
        edges = keep(directed_edges(routes))
        places = keep(edges.select(F.col("start").alias("t")).distinct())
        return CatalogIndex(edges, places, keep(place_index(places)), keep(place_anchors(places)))


def _tokens(q: DataFrame) -> DataFrame:
    """Distinct (q, word) for the tokens of 3+ characters of each text."""
    return q.select("q", F.explode(F.split("q", " ", -1)).alias("word")).where(F.length("word") >= 3).distinct()


def _places_inside(q: DataFrame, places: DataFrame, anchors: DataFrame) -> DataFrame:
    """(q, t) for every place that a text contains."""
    # Places of 3+ characters: q holds t's anchor trigram; confirm.
    in_text = (_grams(q, "q", 3).join(anchors, "g").select("q", "t").distinct()
               .where(F.contains(F.col("q"), F.col("t"))))
    short = places.where(F.length("t").between(1, 2)).select(F.col("t").alias("g"), "t")
    # Only when such places exist: otherwise no text's 1- and 2-grams are made.
    q_short = q.where(short.exists())
    in_text_short = (_grams(q_short, "q", 1).unionByName(_grams(q_short, "q", 2)).join(short, "g")
                     .select("q", "t"))
    # Every text contains an empty place name, if the catalogue has one.
    empty_place = q.where(places.where(F.col("t") == "").exists()).select("q", F.lit("").alias("t"))
    return in_text.unionByName(in_text_short).unionByName(empty_place)


def text_scores(texts: DataFrame, places: DataFrame) -> DataFrame:
    """(q, t, score) for every distinct normalised text and place with a positive score."""
    q = texts.select("q").distinct()
    t = places.select("t").distinct()
    idx = place_index(t)
    # t contains q (equality and the empty text included).
    in_place = q.join(idx, q["q"] == idx["sub"]).select("q", "t")
    tok_hits = _tokens(q).join(idx, F.col("word") == F.col("sub")).select("q", "t")
    cand = in_place.unionByName(_places_inside(q, t, place_anchors(t))).unionByName(tok_hits).distinct()
    return cand.select("q", "t", score(F.col("q"), F.col("t")).alias("score")).where(F.col("score") > 0)


@dataclass
class TextFits:
    """What typed texts fit in a catalogue, without a row for every place that shares a common word.

    ``fits`` has (q, area, score, top) for each text, where an area is one
    place, all places with certain common words, or ``ANYWHERE`` at score 0,
    and ``top`` is the text's highest score.  No area scores more than a place
    in it, and every place reaches its score in one of its areas.  ``links``
    has the lowest (id, reversed) edge between two areas.
    """
    fits: DataFrame
    links: DataFrame

    def routes(self, pairs: DataFrame, condition: str) -> DataFrame:
        """(a, b, id, reversed, score): first edges between areas that fit both texts of a pair.

        ``condition`` is over the scores ``sa`` and ``sb`` and the highest ones, ``top_a`` and ``top_b``.
        """
        def side(text, area, n):
            return self.fits.select(F.col("q").alias(text), F.col("area").alias(area), F.col("score").alias(f"s{n}"),
                                    F.col("top").alias(f"top_{n}"))
        return (pairs.join(side("a", "start", "a"), "a").join(side("b", "end", "b"), "b").where(condition)
                .join(self.links, ["start", "end"])
                .select("a", "b", "id", "reversed", ((F.col("sa") + F.col("sb")) / 2).alias("score")))

    def top_areas(self) -> DataFrame:
        """(q, top, area, words): the areas where each text scores highest; ``words`` is '' unless common words make the area."""
        by_words = F.when(F.startswith("area", F.lit(SEPARATOR)), F.col("area")).otherwise("")
        return self.fits.where("score = top").select("q", "top", "area", by_words.alias("words"))

    def area_sets(self) -> DataFrame:
        """(q, top, words, set, n): codes for the sets of areas where each text scores highest, and their sizes.

        The places of a text are one set.  An area by common words has very many edges, so it is
        a set of its own, whose edges are listed once for all texts.  Texts with the same code
        have the same areas.  ``ANYWHERE``, which is in no place name, is not counted.
        """
        return self.top_areas().groupBy("q", "top", "words").agg(
            F.md5(F.array_join(F.array_sort(F.collect_set("area")), ANYWHERE)).alias("set"),
            F.count(F.when(F.col("area") != ANYWHERE, 1)).alias("n"))

    def highest(self, pairs: DataFrame) -> DataFrame:
        """(a, b, id, reversed, score): the first edge between areas where both texts of a pair score highest.

        Many texts score highest in the same set of areas, such as all whose only
        known word is "terminal", so edges are looked up once per pair of sets.
        For the larger set of a pair, the first edge to each area is found once;
        only the areas of the smaller set are then listed for the pair.
        """
        sets = materialize(self.area_sets())
        members = materialize(sets.groupBy("set", "words").agg(F.min("q").alias("q")).join(self.top_areas(), ["q", "words"])
                              .select("set", "area"))
        a, b = (sets.select(F.col("q").alias(x), F.col("set").alias(f"set_{x}"), F.col("n").alias(f"n_{x}"), F.col("top").alias(f"top_{x}"))
                for x in ("a", "b"))
        named = materialize(pairs.join(a, "a").join(b, "b").where("n_a > 0 OR n_b > 0"))
        set_pairs = materialize(named.select("set_a", "set_b", "n_a", "n_b").distinct())

        def first_edges(larger: str, near: str, smaller: str, far: str, condition: str) -> DataFrame:
            wanted = set_pairs.where(condition).select("set_a", "set_b")
            edges = (members.join(wanted.select(F.col(larger).alias("set")).distinct(), "set")
                     .select(F.col("set").alias(larger), F.col("area").alias(near)).join(self.links, near)
                     .groupBy(larger, far).agg(F.min(F.struct("id", "reversed")).alias("_edge")))
            return (wanted.join(members.select(F.col("set").alias(smaller), F.col("area").alias(far)), smaller)
                    .join(edges, [larger, far]).groupBy("set_a", "set_b").agg(F.min("_edge").alias("_edge")))

        found = (first_edges("set_a", "start", "set_b", "end", "n_a >= n_b")
                 .unionByName(first_edges("set_b", "end", "set_a", "start", "n_a < n_b")))
        best = named.join(found, ["set_a", "set_b"]).groupBy("a", "b", "top_a", "top_b").agg(F.min("_edge").alias("_edge"))
        return best.select("a", "b", "_edge.id", "_edge.reversed", ((F.col("top_a") + F.col("top_b")) / 2).alias("score"))


# Normalised places hold neither of these characters.
ANYWHERE, SEPARATOR = "*", "|"


def text_fits(texts: DataFrame, index: CatalogIndex) -> TextFits:
    """The areas that each distinct normalised text fits, and the edges between areas.

    A word is common when it is in more places than the square root of their
    number.  So a text is scored with few places a word.  Places hold common
    words in very many combinations, but only those words that a text shares
    with them count for its score: an area is all places with these words.
    """
    q = materialize(texts.select("q").where("q IS NOT NULL").distinct())
    # A text inside a place counts as a word of it too.
    words = materialize(_tokens(q).union(q.select("q", F.col("q").alias("word"))).distinct())
    found = materialize(words.select("word").distinct().join(index.substrings, F.col("word") == F.col("sub"))
                        .select("word", "t"))
    places = index.places.agg(F.count("*")).scalar()
    common = found.groupBy("word").agg(F.count("*").alias("_n")).where(F.col("_n") * F.col("_n") > places).select("word")
    held = materialize(found.join(common, "word").groupBy("t").agg(F.array_sort(F.collect_set("word")).alias("held")))

    one_by_one = (words.join(found.join(common, "word", "left_anti"), "word").select("q", "t")
                  .unionByName(q.join(index.places, F.col("q") == F.col("t")).select("q", "t"))
                  .unionByName(_places_inside(q, index.places, index.anchors)).distinct()
                  .select("q", F.col("t").alias("area"), score(F.col("q"), F.col("t")).alias("score")))
    by_word = held.select("held", F.explode("held").alias("word")).distinct()
    known = materialize(words.join(common, "word").groupBy("q").agg(F.array_sort(F.collect_set("word")).alias("known")))
    shared = (known.select("known", F.explode("known").alias("word")).distinct().join(by_word, "word")
              .select("known", "held", F.array_intersect("known", "held").alias("shared")))
    area = F.concat(F.lit(SEPARATOR), F.array_join("shared", SEPARATOR)).alias("area")
    tokens = F.split("q", " ", -1)
    hits = F.size(F.filter(tokens, lambda w: (F.length(w) >= 3) & F.array_contains("shared", w)))
    grouped = (known.join(shared.select("known", "shared").distinct(), "known")
               .select("q", area, F.when(F.array_contains("shared", F.col("q")), F.lit(80.0))
                       .otherwise(hits / F.size(tokens) * F.lit(60.0)).alias("score")))
    fits = one_by_one.unionByName(grouped).unionByName(q.select("q", F.lit(ANYWHERE).alias("area"), F.lit(0.0).alias("score")))

    areas = shared.select("held", area).distinct().groupBy("held").agg(F.collect_list("area").alias("areas"))
    areas = materialize(held.join(areas, "held").select("t", "areas"))

    def areas_of(place):
        return F.explode(F.concat(F.array(F.col(place), F.lit(ANYWHERE)), F.coalesce(f"{place}_areas", F.array().cast("array<string>"))))

    edges = index.edges
    for place in ("start", "end"):
        edges = edges.join(areas.select(F.col("t").alias(place), F.col("areas").alias(f"{place}_areas")), place, "left")
    between = (edges.select("id", "reversed", areas_of("start").alias("_start"), "end", "end_areas")
               .select("id", "reversed", F.col("_start").alias("start"), areas_of("end").alias("_end"))
               .withColumnRenamed("_end", "end").where((F.col("start") != ANYWHERE) | (F.col("end") != ANYWHERE)))
    # Two numeric minima instead of the least pair, so that adding up needs no sort.
    links = between.groupBy("start", "end").agg(F.min(F.when(~F.col("reversed"), F.col("id"))).alias("_forward"),
                                                F.min(F.when(F.col("reversed"), F.col("id"))).alias("_back"))
    backward = F.col("_forward").isNull() | F.coalesce(F.col("_back") < F.col("_forward"), F.lit(False))
    fits = materialize(fits)
    return TextFits(materialize(fits.join(fits.groupBy("q").agg(F.max("score").alias("top")), "q")),
                    materialize(links.select("start", "end", F.least("_forward", "_back").alias("id"), backward.alias("reversed"))))


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with normalised texts and whether they are rejected (an empty text)."""
    r = requests.select("request_id", "user_id", "from_text", "to_text", "ts").distinct()
    rejected = (F.coalesce(F.col("from_text"), F.lit("")) == "") | (F.coalesce(F.col("to_text"), F.lit("")) == "")
    return r.select("*", normalize_location("from_text").alias("a"), normalize_location("to_text").alias("b"),
                    rejected.alias("rejected"))


def directed_edges(routes: DataFrame) -> DataFrame:
    """(id, reversed, start, end): each route forward and as its return trip."""
    r = routes.select("id", normalize_location("from_location").alias("f"),
                      normalize_location("to_location").alias("t"))
    return (r.select("id", F.lit(False).alias("reversed"), F.col("f").alias("start"), F.col("t").alias("end"))
            .unionByName(r.select("id", F.lit(True).alias("reversed"), F.col("t").alias("start"),
                                  F.col("f").alias("end"))))


def _best(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "reversed")
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def best_for_pairs(pairs: DataFrame, routes: DataFrame | CatalogIndex, fits: TextFits | None = None) -> DataFrame:
    """(a, b, id, reversed, score): the best directed route per distinct normalised pair.

    ``fits`` are the ``text_fits`` of at least these pairs' texts, if already computed.
    """
    if fits is None:
        index = routes if isinstance(routes, CatalogIndex) else CatalogIndex.build(routes, materialize)
        fits = text_fits(pairs.select(F.col("a").alias("q")).union(pairs.select(F.col("b").alias("q"))), index)
    # An edge between areas where both texts score highest cannot be beaten.
    highest = materialize(fits.highest(pairs))
    others = pairs.join(highest, ["a", "b"], "left_anti")
    # Some route always leaves the best place of one text, whatever its other end.
    return highest.unionByName(_best(fits.routes(others, "sa + sb > 0 AND sa + sb >= greatest(top_a, top_b)"), ["a", "b"]))


def match_requests(requests: DataFrame, routes: DataFrame | CatalogIndex,
                   min_score: float = MIN_SCORE) -> DataFrame:
    """Distinct requests with their best route: request columns, id, reversed, score.

    Requests without a route at ``min_score`` or with an empty text are left out.
    """
    reqs = normalized_requests(requests).where(~F.col("rejected"))
    return reqs.join(_matched_pairs(reqs, routes, min_score), ["a", "b"]).drop("a", "b", "rejected")


def _matched_pairs(reqs: DataFrame, routes: DataFrame | CatalogIndex, min_score: float) -> DataFrame:
    """The best route of each pair of texts in ``reqs`` that has one at ``min_score``."""
    pairs = materialize(reqs.select("a", "b").distinct())
    return best_for_pairs(pairs, routes).where(F.col("score") >= F.lit(float(min_score)))


def match_routes(requests: DataFrame, routes: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """request_id, route id, reversed and score of each matched request."""
    return match_requests(requests, routes, min_score).select("request_id", "id", "reversed", "score")


def location_scores(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """(text, location, score) for typed texts and catalogue place names scoring above zero."""
    texts = (requests.select(F.col("from_text").alias("text")).union(requests.select(F.col("to_text").alias("text")))
             .where(F.col("text").isNotNull() & (F.col("text") != "")).distinct()
             .withColumn("q", normalize_location("text")))
    places = (routes.select(F.col("from_location").alias("location"))
              .union(routes.select(F.col("to_location").alias("location"))).distinct()
              .withColumn("t", normalize_location("location")))
    s = text_scores(texts, places)
    return texts.join(s, "q").join(places, "t").select("text", "location", "score")


def attach_routes(matches: DataFrame, routes: DataFrame) -> DataFrame:
    """Matches with the route's stored id and endpoints in travel direction."""
    r = routes.select(F.col("id"), F.col("route_id").alias("_rid"), F.col("from_location").alias("_f"),
                      F.col("to_location").alias("_t"))
    m = matches.join(r, "id")
    rev = F.col("reversed")
    return m.select("*", F.when(rev, F.col("_t")).otherwise(F.col("_f")).alias("origin"),
                    F.when(rev, F.col("_f")).otherwise(F.col("_t")).alias("destination"),
                    F.col("_rid").alias("canonical_route_id")).drop("_rid", "_f", "_t")


def smart_search(requests: DataFrame, routes: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Best route per request as the searcher sees it: '_rev' id and endpoints in travel direction."""
    m = attach_routes(match_requests(requests, routes, min_score), routes)
    rid = F.when(F.col("reversed"), F.concat("canonical_route_id", F.lit("_rev"))).otherwise(F.col("canonical_route_id"))
    return m.select("request_id", "user_id", rid.alias("route_id"), F.col("origin").alias("from_location"),
                    F.col("destination").alias("to_location"), "score")


def loggable(matched: DataFrame, users: DataFrame) -> DataFrame:
    """Matches whose user is anonymous or known; unknown users' matches are not logged."""
    known = users.select(F.col("id").alias("_uid"), F.lit(True).alias("_known")).distinct()
    return join_users(matched, known, "_uid").where("user_id IS NULL OR _known").drop("_known")


def log_rows(matched: DataFrame, users: DataFrame) -> DataFrame:
    """Search-log rows for matches (from ``attach_routes``) by anonymous or known users.

    Columns: request_id, user_id, route_id (canonical), origin, destination, searched_at.
    """
    return loggable(matched, users).select("request_id", "user_id", F.col("canonical_route_id").alias("route_id"),
                                           "origin", "destination", F.col("ts").alias("searched_at"))


def bump_counters(routes: DataFrame, logged: DataFrame) -> DataFrame:
    """Catalogue with ``search_count`` advanced by one per logged match of each route (by id)."""
    per = logged.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    return (routes.join(per, "id", "left")
            .withColumn("search_count", (F.col("search_count") + F.coalesce("_n", F.lit(0))).cast("bigint"))
            .drop("_n"))


def match_rate_daily(requests: DataFrame, routes: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Per UTC request date: requests, rejected (empty text), matched and reversed matches."""
    reqs = normalized_requests(requests)
    m = _matched_pairs(reqs.where(~F.col("rejected")), routes, min_score).select("a", "b", "reversed")
    # A rejected request may share its normalised texts with one that is answered.
    j = (reqs.join(m, ["a", "b"], "left")
         .withColumn("reversed", F.when(~F.col("rejected"), F.col("reversed"))))
    return (j.groupBy(utc_date("ts").alias("request_date"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("rejected"), 1)).alias("rejected"),
                 F.count("reversed").alias("matched"),
                 F.count(F.when(F.col("reversed"), 1)).alias("reversed"))
            .orderBy("request_date"))
