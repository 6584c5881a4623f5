"""What changed in the usage facts between two published warehouse versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.text import representative
from routewise.plans import refresh

FACTS = "fact_route_usage"


def differing_months(spark: SparkSession, old: str, new: str) -> DataFrame:
    """The months whose facts are not stored in the same files by both versions.

    An incremental merge rewrites only the months it touches, so most months are shared.
    """
    before, after = (refresh.read_manifest(spark, folder, FACTS).select("year_month", "path") for folder in (old, new))
    return before.exceptAll(after).union(after.exceptAll(before)).select("year_month").distinct()


def fact_changes(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Facts that only one version has, or whose counts differ.

    ``old`` and ``new`` are the folders of two published versions, of one warehouse or of
    two.  Surrogate keys may differ between them, so facts are matched by date, route id
    (ignoring case, accents and trailing spaces) and user.  Only months that the versions
    do not share are read.
    """
    months = differing_months(spark, old, new)
    names = [spark.read.parquet(f"{folder}/dim_route").select("route_key", "route_id") for folder in (old, new)]
    groups = representative(names[0].union(names[1]), "route_id", "_route")

    def side(folder: str, dim: DataFrame, mine: str, other: str) -> DataFrame:
        none = F.lit(None).cast("bigint")
        facts = refresh.read_partitioned(spark, folder, FACTS, months).join(dim.join(groups, "route_id"), "route_key")
        return facts.select("date_key", "_route", "user_id", F.col("route_id").alias(f"{mine}_id"), F.lit(None).cast("string").alias(f"{other}_id"),
                            F.col("search_count").alias(f"{mine}_searches"), F.col("save_count").alias(f"{mine}_saves"),
                            none.alias(f"{other}_searches"), none.alias(f"{other}_saves"))

    counts = ["old_searches", "new_searches", "old_saves", "new_saves"]
    both = side(old, names[0], "old", "new").unionByName(side(new, names[1], "new", "old"))
    both = both.groupBy("date_key", "_route", "user_id").agg(F.max("old_id").alias("old_id"), F.max("new_id").alias("new_id"),
                                                             *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
    differs = (F.col("old_searches") != F.col("new_searches")) | (F.col("old_saves") != F.col("new_saves"))
    change = F.when(F.col("old_id").isNull(), "added").when(F.col("new_id").isNull(), "removed").when(differs, "changed")
    return both.select(change.alias("change"), "date_key", F.coalesce("new_id", "old_id").alias("route_id"), "user_id", *counts).where("change IS NOT NULL")
