"""Incremental merge of new (and late) searches and saves into the published star.

Only the months that receive rows are rewritten: their buckets are summed
with the new ones and their facts rebuilt; the other months of the new
snapshot point at the partition folders of the previous one through the
partition manifests.  Dimensions are extended (existing keys and labels
never change) and everything is published under one commit marker.

The ids of loaded rows are kept by month, so rows that an earlier load or a
retried merge already brought are left out: merging them again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators import warehouse as W
from routewise.plans import refresh, snapshots


def merge_increment(spark: SparkSession, root: str, history: DataFrame, saves: DataFrame,
                    users: DataFrame) -> int:
    """Merge the given rows into the newest snapshot under ``root``; returns the new version.

    The warehouse must have been refreshed with ``keep_ids``.
    """
    prev = snapshots.latest_version(spark, root)
    if prev is None:
        raise FileNotFoundError(f"no snapshot to merge into under {root}")
    old = snapshots.version_path(root, prev)
    version = max(snapshots.list_versions(spark, root, committed_only=False), default=0) + 1
    folder = snapshots.version_path(root, version)

    acts = W.activity(history, saves)
    touched = acts.select(refresh.month_of().alias("year_month")).distinct()
    known = refresh.read_partitioned(spark, old, "loaded", touched)
    acts.join(known, ["date_key", "src", "id"], "left_anti").write.parquet(f"{folder}/_increment")
    acts = spark.read.parquet(f"{folder}/_increment")
    W.bucket_counts(acts).write.parquet(f"{folder}/_increment_buckets")
    new_b = spark.read.parquet(f"{folder}/_increment_buckets")
    months = new_b.select(refresh.month_of().alias("year_month")).distinct()

    old_b = refresh.read_partitioned(spark, old, "buckets", months)
    merged = (old_b.unionByName(new_b).groupBy(*W.BUCKET)
              .agg(F.sum("search_count").cast("bigint").alias("search_count"),
                   F.sum("save_count").cast("bigint").alias("save_count"),
                   F.min("first_search_id").alias("first_search_id"),
                   F.min("first_save_id").alias("first_save_id")))
    refresh.write_partitioned(spark, merged, folder, "buckets", refresh.read_manifest(spark, old, "buckets"))
    b = refresh.read_partitioned(spark, folder, "buckets", months)

    rg = W.route_groups(new_b)
    W.dim_route(rg.groups, acts, spark.read.parquet(f"{old}/dim_route")).write.parquet(f"{folder}/dim_route")
    W.dim_user(new_b, users, spark.read.parquet(f"{old}/dim_user")).write.parquet(f"{folder}/dim_user")
    droute = spark.read.parquet(f"{folder}/dim_route")
    duser = spark.read.parquet(f"{folder}/dim_user")

    rids = b.select("rid").distinct()
    keys = rids.join(droute.select(F.col("route_id").alias("_d"), "route_key"),
                     W.fold(F.col("rid")) == W.fold(F.col("_d"))).select("rid", "route_key")
    facts = W.fact_route_usage(b, keys, duser)
    refresh.write_partitioned(spark, facts, folder, "fact_route_usage",
                              refresh.read_manifest(spark, old, "fact_route_usage"))
    loaded = refresh.read_partitioned(spark, old, "loaded", months).unionByName(acts.select("date_key", "src", "id"))
    refresh.write_partitioned(spark, loaded, folder, "loaded", refresh.read_manifest(spark, old, "loaded"))
    spark.read.parquet(f"{old}/dim_date").write.parquet(f"{folder}/dim_date")
    snapshots.commit(spark, folder)
    return version
