"""Approximate reach and loyalty: distinct signed-in searchers per route and month, and those who return.

HyperLogLog sketches merge in the partial aggregate, so each task ships one
small sketch per group instead of the user ids, and the hot route costs no more
than any other.  One pass over the log and one method serve groups of every
size.  Repeated log rows do not change a distinct count.

Loyalty needs the users that two months have in common, so it keeps a theta
sketch per route and month: such sketches can be intersected, and merged when
later rows of the same month arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.dates import utc_date


def _signed_in(history: DataFrame) -> DataFrame:
    """(user_id, route_id, month 'YYYY-MM') of searches by known users with a route id."""
    return (history.where(F.col("user_id").isNotNull() & F.col("route_id").isNotNull() & (F.col("route_id") != ""))
            .select("user_id", "route_id", F.date_format(utc_date("searched_at"), "yyyy-MM").alias("month")))


def route_reach(history: DataFrame, precision: int = 14) -> DataFrame:
    """(route_id, month 'YYYY-MM', reach) for signed-in searches with a route id; sketches have 2^precision registers."""
    return _signed_in(history).groupBy("route_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("double").alias("reach"))


def add_visitors(history: DataFrame, path: str, precision: int = 14) -> None:
    """Add the searchers of new log rows to the summaries kept at ``path``.

    Only the given rows are read.  Adding the same rows again changes no answer,
    so a load that failed halfway can simply be repeated.
    """
    (_signed_in(history).groupBy("route_id", "month").agg(F.theta_sketch_agg("user_id", precision).alias("visitors"))
     .write.mode("append").parquet(path))


def route_loyalty(summaries: DataFrame, precision: int = 14) -> DataFrame:
    """Per route and month, its users, those who return in the next month, and their share.

    ``summaries`` are rows that ``add_visitors`` stored.  Groups under 2^precision
    users are counted exactly; beyond that the standard error is under 1% (for
    returning users, of the users of both months together).
    """
    merged = summaries.groupBy("route_id", "month").agg(F.theta_union_agg("visitors", precision).alias("visitors"))
    months = Window.partitionBy("route_id").orderBy("month")
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    later = F.when(F.lead("month").over(months) == following, F.lead("visitors").over(months))
    counted = merged.withColumn("later", later).select(
        "route_id", "month", F.theta_sketch_estimate("visitors").cast("double").alias("users"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("visitors", "later")), F.lit(0)).cast("double").alias("returning"))
    return counted.withColumn("loyalty", F.col("returning") / F.col("users"))
