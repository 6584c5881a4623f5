"""OLAP questions on the route-usage star: top-k, trend, roll-up, drill-down, slice, dice, rank.

Filters on names (route id, destination) compare ignoring case, accents and
trailing spaces.  They are applied to the route dimension, which is small,
and reach the facts through a join on route_key; date filters become a
``date_key`` range on the facts so a partitioned fact table is pruned.
Every sum runs as a partial aggregate before its shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.dates import as_date
from routewise.functions.text import fold, representative
from routewise.operators.warehouse import Star
from routewise.session import materialize

MAX_TOP = 50
MAX_TREND_DAYS = 365


def take_limit(value, default: int, cap: int | None = None) -> int:
    """Missing, zero or non-numeric takes the default, then the cap; negative is an error."""
    try:
        n = int(value) if value is not None and value != "" else 0
    except (TypeError, ValueError):
        n = 0
    if n < 0:
        raise ValueError(f"limit must not be negative: {value!r}")
    if n == 0:
        n = default
    return min(n, cap) if cap else n


def _given(v) -> bool:
    if isinstance(v, Column):
        return True
    return v is not None and v != ""


def _key(d) -> int:
    d = as_date(d)
    return d.year * 10000 + d.month * 100 + d.day


def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def routes_matching(star: Star, route_id=None, destination=None) -> DataFrame:
    """Route dimension rows passing the name filters (values or one-value columns)."""
    r = star.dim_route
    if _given(route_id):
        r = r.where(fold("route_id") == fold(_value(route_id)))
    if _given(destination):
        r = r.where(fold("destination") == fold(_value(destination)))
    return r


def busiest_destination(star: Star) -> Column:
    """Scalar subquery: the destination with the most searches (ties by spelling)."""
    return top_destinations(star, 1).select("destination").scalar()


def star_join(star: Star, route_id=None, destination=None, year=None, month=None, day=None,
              from_date=None, to_date=None) -> DataFrame:
    """Facts with calendar and route attributes; facts outside the calendar drop out.

    All filters are optional and AND-ed; empty means absent.
    """
    f = _facts_for_dates(star, year, from_date, to_date)
    if _given(from_date):
        f = f.where(F.col("date_key") >= _key(from_date))
    if _given(to_date):
        f = f.where(F.col("date_key") <= _key(to_date))
    d = star.dim_date
    if _given(year):
        d = d.where(F.col("year") == int(year))
    if _given(month):
        d = d.where(F.col("month") == int(month))
    if _given(day):
        d = d.where(F.col("day") == int(day))
    r = routes_matching(star, route_id, destination)
    # The calendar has a fixed, small size (one row per day of the range).
    j = f.join(F.broadcast(d), "date_key").join(r, "route_key")
    return j.select("date_key", "full_date", "day", "month", "quarter", "year", "route_key", "route_id",
                    "origin", "destination", "user_id", "search_count", "save_count", "average_rating")


def _facts_for_dates(star: Star, year=None, from_date=None, to_date=None) -> DataFrame:
    """Facts, reading only the months a year or date range can touch when the star allows it."""
    if star.facts_between is None or isinstance(year, Column):
        return star.facts
    lo = hi = None
    if _given(year):
        lo, hi = int(year) * 100 + 1, int(year) * 100 + 12
    if _given(from_date):
        d = as_date(from_date)
        lo = max(lo or 0, d.year * 100 + d.month)
    if _given(to_date):
        d = as_date(to_date)
        hi = min(hi or 999999, d.year * 100 + d.month)
    if lo is None and hi is None:
        return star.facts
    return star.facts_between(lo, hi)


STAR_COLUMNS = ["date_key", "full_date", "day", "month", "quarter", "year", "route_id", "origin",
                "destination", "user_id", "search_count", "save_count"]


def filter_usage(star: Star, route_id=None, destination=None, year=None, month=None, day=None,
                 from_date=None, to_date=None) -> DataFrame:
    """Joined facts satisfying every given filter."""
    return star_join(star, route_id, destination, year, month, day, from_date, to_date).select(*STAR_COLUMNS)


def search_summary(star: Star, as_of=None) -> DataFrame:
    """One row: searches in total (any date), on ``as_of`` and in its calendar month."""
    d = as_date(as_of or "2026-06-30")
    today = _key(d)
    m0, m1 = d.year * 10000 + d.month * 100, d.year * 10000 + d.month * 100 + 99
    k = F.col("date_key")
    agg = star.facts.agg(
        F.sum("search_count").alias("t"),
        F.sum(F.when(k == today, F.col("search_count"))).alias("d"),
        F.sum(F.when(k.between(m0, m1), F.col("search_count"))).alias("m"))
    return agg.select(*(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(n) for c, n in
                        (("t", "total_searches"), ("d", "today_searches"), ("m", "month_searches"))))


def _route_totals(star: Star, measure: str, out: str) -> DataFrame:
    per = star.facts.groupBy("route_key").agg(F.sum(measure).cast("bigint").alias(out))
    return per.join(star.dim_route, "route_key")


def most_searched(star: Star, limit=10) -> DataFrame:
    """Top routes by total searches over all dates, ties by route_id."""
    n = take_limit(limit, 10, MAX_TOP)
    t = _route_totals(star, "search_count", "total_searches")
    return (t.orderBy(F.desc("total_searches"), "route_id").limit(n)
            .select("route_id", "origin", "destination", "total_searches"))


def most_saved(star: Star, limit=10) -> DataFrame:
    """Top routes by total saves over all dates, ties by route_id."""
    n = take_limit(limit, 10, MAX_TOP)
    t = _route_totals(star, "save_count", "total_saves")
    return (t.orderBy(F.desc("total_saves"), "route_id").limit(n)
            .select("route_id", "origin", "destination", "total_saves"))


def top_destinations(star: Star, limit=10) -> DataFrame:
    """Top destinations by searches; spellings equal ignoring case, accents, trailing spaces merge."""
    n = take_limit(limit, 10, MAX_TOP)
    t = _route_totals(star, "search_count", "total_searches")
    reps = representative(t, "destination", "dest")
    per = (t.join(reps, "destination").groupBy("dest")
           .agg(F.sum("total_searches").cast("bigint").alias("total_searches")))
    return (per.orderBy(F.desc("total_searches"), "dest").limit(n)
            .select(F.col("dest").alias("destination"), "total_searches"))


def search_trend(star: Star, as_of=None, days=30) -> DataFrame:
    """Searches per calendar day from ``as_of - days`` on; save-only days show 0."""
    n = take_limit(days, 30, MAX_TREND_DAYS)
    start = as_date(as_of or "2026-06-30") - _dt.timedelta(days=n)
    f = star.facts.where(F.col("date_key") >= _key(start))
    d = star.dim_date.where(F.col("full_date") >= F.lit(start))
    return (f.join(F.broadcast(d), "date_key").groupBy("full_date")
            .agg(F.sum("search_count").cast("bigint").alias("searches")).orderBy("full_date"))


def usage_rollup(star: Star, route_id=None, destination=None) -> DataFrame:
    """Totals by (year, month, day) with month, year and grand-total subtotals."""
    j = star_join(star, route_id=route_id, destination=destination)
    g = j.rollup("year", "month", "day").agg(
        F.sum("search_count").cast("bigint").alias("total_searches"),
        F.sum("save_count").cast("bigint").alias("total_saves"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "month") \
        .when(F.col("_gid") == 3, "year").otherwise("grand_total")
    return (g.select("year", "month", "day", "total_searches", "total_saves", level.alias("level"))
            .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(),
                     F.col("day").asc_nulls_first()))


def _totals(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("search_count").cast("bigint").alias("total_searches"),
                                 F.sum("save_count").cast("bigint").alias("total_saves"))


def _null_s():
    return F.lit(None).cast("string")


def _null_i():
    return F.lit(None).cast("int")


def drilldown_months(star: Star, year=2025, destination=None) -> DataFrame:
    """Both totals per month of one year."""
    j = star_join(star, destination=destination, year=year)
    return (_totals(j, "year", "month")
            .select("year", "month", _null_i().alias("day"), _null_s().alias("origin"), _null_s().alias("destination"),
                    "total_searches", "total_saves").orderBy("year", "month"))


def drilldown_days(star: Star, year=2025, month=6, destination=None) -> DataFrame:
    """Both totals per day of one month."""
    j = star_join(star, destination=destination, year=year, month=month)
    return (_totals(j, "year", "month", "day")
            .select("year", "month", "day", _null_s().alias("origin"), _null_s().alias("destination"),
                    "total_searches", "total_saves").orderBy("year", "month", "day"))


def _lit_int(v):
    return F.lit(int(v)).cast("int") if _given(v) else _null_i()


def drilldown_routes(star: Star, year=2025, month=6, day=15, destination=None) -> DataFrame:
    """Both totals per route on the given date parts; date columns echo the arguments."""
    j = star_join(star, destination=destination, year=year, month=month, day=day)
    per = _totals(j, "route_key", "route_id", "origin", "destination")
    return (per.orderBy(F.desc("total_searches"), "route_id")
            .select(_lit_int(year).alias("year"), _lit_int(month).alias("month"), _lit_int(day).alias("day"),
                    "origin", "destination", "total_searches", "total_saves"))


def drilldown(star: Star, year=None, month=None, day=None, destination=None) -> DataFrame:
    """Route, day or month granularity by the finest date argument given."""
    if _given(day):
        out, level = drilldown_routes(star, year, month, day, destination), "route"
    elif _given(month):
        j = star_join(star, destination=destination, year=year, month=month)
        out = (_totals(j, "year", "month", "day")
               .select("year", "month", "day", _null_s().alias("origin"), _null_s().alias("destination"),
                       "total_searches", "total_saves").orderBy("year", "month", "day"))
        level = "day"
    else:
        j = star_join(star, destination=destination, year=year)
        out = (_totals(j, "year", "month")
               .select("year", "month", _null_i().alias("day"), _null_s().alias("origin"),
                       _null_s().alias("destination"), "total_searches", "total_saves").orderBy("year", "month"))
        level = "month"
    return out.select(F.lit(level).alias("level"), *out.columns)


def usage_slice(star: Star, destination: str, limit=200) -> DataFrame:
    """Unaggregated facts of one destination, newest first (user hidden)."""
    if not _given(destination):
        raise ValueError("destination is required")
    j = star_join(star, destination=destination)
    return (j.orderBy(F.desc("full_date"), "route_id", "search_count", "save_count").limit(int(limit))
            .select("origin", "destination", "full_date", "search_count", "save_count"))


def usage_dice(star: Star, destination: str | None = None, month: int | None = None) -> DataFrame:
    """Totals per route, year and month, optionally for one destination and one month of every year."""
    j = star_join(star, destination=destination, month=month)
    per = _totals(j, "route_key", "route_id", "origin", "destination", "year", "month")
    return (per.orderBy(F.desc("total_searches"), "route_id", "year")
            .select("origin", "destination", "year", "month", "total_searches", "total_saves"))


def usage_dice_rated(star: Star, destination: str, month: int, min_rating=4) -> DataFrame:
    """Searches and unweighted mean rating per labels, year and month of well-rated facts.

    Facts are filtered (destination, month, rating) before grouping.  Spellings of a label
    that differ only in case, accents or trailing spaces are one, shown as the smallest.
    """
    j = star_join(star, destination=destination, month=month)
    kept = j.where(F.col("average_rating") >= F.lit(min_rating))
    for label in ("origin", "destination"):
        kept = kept.join(representative(kept, label, "_shown"), label).drop(label).withColumnRenamed("_shown", label)
    return (kept.groupBy("origin", "destination", "year", "month")
            .agg(F.sum("search_count").cast("bigint").alias("total_searches"),
                 F.avg(F.col("average_rating").cast("double")).alias("avg_rating")))


def _usage_per_day(star: Star, from_date=None, to_date=None, route_id=None, destination=None) -> DataFrame:
    j = star_join(star, route_id=route_id, destination=destination, from_date=from_date, to_date=to_date)
    return (j.groupBy("route_key", "route_id", "origin", "destination", "full_date")
            .agg(F.sum("search_count").cast("bigint").alias("searches"), F.sum("save_count").cast("bigint").alias("saves"))
            .select("route_id", "origin", "destination", "full_date", "searches", "saves"))


def route_usage_report(star: Star, from_date=None, to_date=None, route_id=None, destination=None,
                       limit=1000) -> DataFrame:
    """Searches and saves per route and day; latest days, then busiest routes, first."""
    out = (_usage_per_day(star, from_date, to_date, route_id, destination)
           .orderBy(F.desc("full_date"), F.desc("searches"), "route_id"))
    return out if limit is None else out.limit(int(limit))


def printed_report(star: Star, from_date=None, to_date=None, route_id=None, destination=None, max_rows=None) -> DataFrame:
    """The route usage report with numbered rows and its row total, which ``max_rows`` does not change.

    Each day's routes are numbered on their own and shifted by the sizes of the
    later days, so only one count per day comes together in one place.
    """
    rows = materialize(_usage_per_day(star, from_date, to_date, route_id, destination))
    later = Window.orderBy(F.desc("full_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("full_date").count().select(
        "full_date", F.coalesce(F.sum("count").over(later), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("full_date").orderBy(F.desc("searches"), "route_id"))
    numbered = rows.withColumn("within", within).join(days, "full_date").select(
        (F.col("before") + F.col("within")).cast("bigint").alias("row_number"), F.lit(rows.count()).cast("bigint").alias("total_rows"),
        *rows.columns)
    if max_rows is not None:
        numbered = numbered.where(F.col("row_number") <= int(max_rows))
    return numbered.orderBy("row_number")


def route_popularity(star: Star, destination=None, limit=100) -> DataFrame:
    """Totals per route with a competition rank by searches (ties share, gaps follow).

    The rank of a row in the top ``limit`` counts only routes with more
    searches, all of which are in that prefix, so ranking the prefix (at most
    ``limit`` rows) equals ranking every route.  Without a limit, the routes of
    each total are counted first and only the distinct totals are ranked.
    """
    j = star_join(star, destination=destination)
    per = _totals(j, "route_key", "route_id", "origin", "destination")
    if limit is None:
        above = F.sum("count").over(Window.orderBy(F.desc("total_searches")).rowsBetween(Window.unboundedPreceding, -1))
        ranks = per.groupBy("total_searches").count().select(
            "total_searches", (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("popularity_rank"))
        return (per.join(ranks, "total_searches").orderBy(F.desc("total_searches"), "route_id")
                .select("route_id", "origin", "destination", "total_searches", "total_saves", "popularity_rank"))
    top = per.orderBy(F.desc("total_searches"), "route_id").limit(int(limit))
    rank = F.rank().over(Window.orderBy(F.desc("total_searches")))
    return (top.select("route_id", "origin", "destination", "total_searches", "total_saves",
                       rank.cast("int").alias("popularity_rank"))
            .orderBy(F.desc("total_searches"), "route_id"))


def rated_facts(star: Star, rating) -> Star:
    """The star with ``average_rating`` set from a column expression over the facts."""
    return Star(star.dim_date, star.dim_route, star.dim_user,
                star.facts.withColumn("average_rating", rating.cast("decimal(3,2)")))


def date_key_of(d) -> int:
    """YYYYMMDD integer of a date or ISO string."""
    return _key(d)

