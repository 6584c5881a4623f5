"""Full warehouse refresh published as one atomic snapshot, with a run audit.

Steps, each written before the next reads it (so an executor lost late in
the run does not recompute the whole lineage):

1. activity -> daily buckets at exact route id (the one fact-sized shuffle);
   the write is observed to count searches, saves and buckets read;
2. dimensions extended from the buckets, existing keys kept;
3. facts keyed by surrogates, partitioned by ``year_month`` so date filters
   prune files;
4. the calendar;
5. the commit marker, then an audit record appended to the runs table.

A failure before the marker leaves the previous snapshot as the newest
committed one; the audit record then says what went wrong.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from routewise import schemas
from routewise.functions.dates import date_from_key
from routewise.operators import warehouse as W
from routewise.plans import snapshots

RUNS = "_runs"
BUCKET_SCHEMA = schemas.ddl("date_key int, rid string, user_id bigint, search_count bigint, save_count bigint, "
                            "first_search_id bigint, first_save_id bigint")
FACT_SCHEMA = schemas.ddl("date_key int, route_key bigint, user_key bigint, user_id bigint, search_count bigint, "
                          "save_count bigint, average_rating rating")
LOADED_SCHEMA = schemas.ddl("date_key int, src int, id bigint")
RUN_SCHEMA = schemas.ddl("version bigint, run_at timestamp, success boolean, searches_read bigint, "
                         "saves_read bigint, buckets bigint, facts_deleted bigint, facts_inserted bigint, "
                         "error string")


@dataclass
class RefreshResult:
    version: int | None
    success: bool
    searches_read: int
    saves_read: int
    buckets: int
    facts_deleted: int
    facts_inserted: int
    error: str | None


MANIFEST = "{}_partitions"
ORDER = {"buckets": ["date_key", "rid", "user_id"], "fact_route_usage": ["date_key", "route_key", "user_id"],
         "loaded": ["date_key", "id"]}


def month_of(date_key_col: str = "date_key"):
    return (F.col(date_key_col) / 100).cast("int")


def write_partitioned(spark: SparkSession, df: DataFrame, folder: str, table: str,
                      manifest: DataFrame | None = None,
                      rows: Observation | None = None, metrics: list | None = None, sorted_out: bool = False) -> None:
    """Write ``df`` partitioned by month into ``folder/table`` and record its partitions.

    The manifest (year_month, path) lists the partition folders that make
    up the table.  ``manifest`` carries over entries of months not written
    here (folders of earlier snapshots), which is how a merge publishes a
    table while rewriting only some months.  ``rows`` observes the written
    row count and ``metrics`` (extra aggregate columns) with it, after the
    repartition, whose sampling pass must not count.

    The rows are range-partitioned by date and then by what identifies them
    within a date, so most tasks write one or two month folders and a date
    that holds most of the rows is still written by many tasks.  ``sorted_out``
    tells that they are dealt like that already.
    """
    out = f"{folder}/{table}"
    if not sorted_out:
        df = df.repartitionByRange(*ORDER[table])
    if rows is not None:
        df = df.observe(rows, F.count(F.lit(1)).alias("n"), *(metrics or []))
    df.withColumn("year_month", month_of()).write.partitionBy("year_month").parquet(out)
    written = [(int(m), p) for m, p in _partition_folders(spark, out)]
    new = spark.createDataFrame(written, "year_month int, path string")
    if manifest is not None:
        new = manifest.join(new.select("year_month"), "year_month", "left_anti").unionByName(new)
    new.write.parquet(f"{folder}/{MANIFEST.format(table)}")


def _partition_folders(spark: SparkSession, out: str) -> list[tuple[str, str]]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    res = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("year_month="):
                res.append((name.split("=", 1)[1], st.getPath().toString()))
    return res


def read_manifest(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{MANIFEST.format(table)}")


def read_partitioned(spark: SparkSession, folder: str, table: str, months: DataFrame | None = None,
                     lo: int | None = None, hi: int | None = None) -> DataFrame:
    """A month-partitioned table through its manifest (optionally only some months).

    ``months`` (a year_month column) or the bounds ``lo``/``hi`` (YYYYMM,
    inclusive) pick the months.  The manifest has one row per month, so
    listing it on the driver is small.
    """
    man = read_manifest(spark, folder, table)
    if months is not None:
        man = man.join(months, "year_month", "left_semi")
    if lo is not None:
        man = man.where(F.col("year_month") >= lo)
    if hi is not None:
        man = man.where(F.col("year_month") <= hi)
    paths = [r["path"] for r in man.collect()]
    schema = {"buckets": BUCKET_SCHEMA, "fact_route_usage": FACT_SCHEMA, "loaded": LOADED_SCHEMA}[table]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _previous_fact_count(spark: SparkSession, root: str) -> int:
    v = snapshots.latest_version(spark, root)
    if v is None:
        return 0
    return read_partitioned(spark, snapshots.version_path(root, v), "fact_route_usage").count()


def refresh_warehouse(spark: SparkSession, history: DataFrame, saves: DataFrame, users: DataFrame, root: str,
                      calendar: tuple[str, str] = (W.CALENDAR_START, W.CALENDAR_END),
                      source: str | None = None, keep_ids: bool = False) -> RefreshResult:
    """Rebuild all facts, extend the dimensions, publish atomically and audit the run.

    ``source`` names the state of the input.  A warehouse that is to take
    increments needs ``keep_ids``: the ids of the loaded rows, by month.
    """
    run_at = _dt.datetime.now(_dt.timezone.utc)
    counts = dict(searches_read=0, saves_read=0, buckets=0, facts_deleted=0, facts_inserted=0)
    version, error = None, None
    try:
        prev = snapshots.latest_version(spark, root)
        existing_routes = snapshots.read(spark, root, "dim_route") if prev is not None else None
        existing_users = snapshots.read(spark, root, "dim_user") if prev is not None else None
        counts["facts_deleted"] = _previous_fact_count(spark, root)

        version = max(snapshots.list_versions(spark, root, committed_only=False), default=0) + 1
        folder = snapshots.version_path(root, version)
        acts = W.activity(history, saves)

        obs = Observation("buckets")
        write_partitioned(spark, W.sorted_bucket_counts(acts), folder, "buckets", rows=obs, sorted_out=True,
                          metrics=[F.sum("search_count").alias("searches"), F.sum("save_count").alias("saves")])
        m = obs.get
        counts.update(buckets=int(m["n"] or 0), searches_read=int(m["searches"] or 0),
                      saves_read=int(m["saves"] or 0))
        b = read_partitioned(spark, folder, "buckets")

        # Written first: Spark knows the size of files before it joins the log with them, and needs not shuffle it.
        rg = W.route_groups(b)
        rg.route_map.write.parquet(f"{folder}/_route_map")
        route_map = spark.read.parquet(f"{folder}/_route_map")
        W.dim_route(W.group_rows(route_map), acts, existing_routes).write.parquet(f"{folder}/dim_route")
        W.dim_user(b, users, existing_users).write.parquet(f"{folder}/dim_user")
        droute = spark.read.parquet(f"{folder}/dim_route")
        duser = spark.read.parquet(f"{folder}/dim_user")
        W.route_keys(route_map, droute).write.parquet(f"{folder}/_route_keys")

        fobs = Observation("facts")
        facts = W.fact_route_usage(b, spark.read.parquet(f"{folder}/_route_keys"), duser, sort_out=True)
        write_partitioned(spark, facts, folder, "fact_route_usage", rows=fobs, sorted_out=True)
        counts["facts_inserted"] = int(fobs.get["n"] or 0)
        W.dim_date(spark, *calendar).write.parquet(f"{folder}/dim_date")
        if keep_ids:
            write_partitioned(spark, acts.select("date_key", "src", "id"), folder, "loaded")
        snapshots.commit(spark, folder, source)
    except Exception as exc:  # the run record says what failed; readers keep the old snapshot
        error = f"{type(exc).__name__}: {exc}"
    result = RefreshResult(version if error is None else None, error is None, error=error, **counts)
    _append_run(spark, root, run_at, result, version)
    return result


def _append_run(spark: SparkSession, root: str, run_at, r: RefreshResult, version) -> None:
    row = [(version, run_at, r.success, r.searches_read, r.saves_read, r.buckets, r.facts_deleted,
            r.facts_inserted, r.error)]
    spark.createDataFrame(row, RUN_SCHEMA).write.mode("append").parquet(f"{root.rstrip('/')}/{RUNS}")


def runs(spark: SparkSession, root: str) -> DataFrame:
    """Every audit record, oldest first."""
    return spark.read.schema(RUN_SCHEMA).parquet(f"{root.rstrip('/')}/{RUNS}").orderBy("run_at")


def status(spark: SparkSession, root: str) -> DataFrame:
    """The latest audit record: the warehouse status."""
    return runs(spark, root).orderBy(F.desc("run_at")).limit(1).drop("version")


def star(spark: SparkSession, root: str, version: int | None = None) -> W.Star:
    """The published star; facts are read from their month partitions."""
    v = snapshots.latest_version(spark, root) if version is None else version
    def rd(t):
        return snapshots.read(spark, root, t, v)
    folder = snapshots.version_path(root, v)
    facts = read_partitioned(spark, folder, "fact_route_usage")

    def between(lo, hi):
        return read_partitioned(spark, folder, "fact_route_usage", lo=lo, hi=hi)
    return W.Star(rd("dim_date"), rd("dim_route"), rd("dim_user"), facts, between)


def freshness(spark: SparkSession, root: str, history: DataFrame, saves: DataFrame) -> DataFrame:
    """What the warehouse under ``root`` does not reflect of the given logs; one row per source.

    A date is stale when its searches (copies counted once) or saves differ in
    number from the published facts.  Nothing is written to the warehouse.
    """
    per_row = W.activity(history, saves).groupBy("src", "date_key", "id").agg(F.count(F.lit(1)).alias("rows"))
    days = per_row.select("src", "date_key", F.when(F.col("src") == W.SEARCH, 1).otherwise(F.col("rows")).alias("given"),
                          F.lit(0).cast("bigint").alias("loaded"))
    version = snapshots.latest_version(spark, root)
    if version is not None:
        counts = F.array(*(F.struct(F.lit(src).alias("src"), F.col(c).alias("loaded"))
                           for src, c in ((W.SEARCH, "search_count"), (W.SAVE, "save_count"))))
        facts = read_partitioned(spark, snapshots.version_path(root, version), "fact_route_usage")
        days = days.unionByName(facts.select("date_key", F.inline(counts)).withColumn("given", F.lit(0)))
    days = days.groupBy("src", "date_key").agg(F.sum("given").alias("given"), F.sum("loaded").alias("loaded"))
    stale = F.when(F.col("given") != F.col("loaded"), F.col("date_key"))
    totals = days.groupBy("src").agg(F.sum("given").alias("given"), F.sum("loaded").alias("loaded"),
                                     F.count(stale).alias("stale_dates"), F.min(stale).alias("first_stale"))
    audit = (runs(spark, root) if snapshots.exists(spark, f"{root.rstrip('/')}/{RUNS}") else spark.createDataFrame([], RUN_SCHEMA))
    audit = audit.agg(F.max_by("success", "run_at").alias("last_run_ok"),
                      F.max(F.when(F.col("success"), F.col("run_at"))).alias("refreshed_at"))
    audit = audit.withColumn("src", F.explode(F.array(F.lit(W.SEARCH), F.lit(W.SAVE))))
    sources = spark.createDataFrame([(W.SEARCH, "searches"), (W.SAVE, "saves")], "src int, source string")
    zero = F.lit(0).cast("bigint")
    return sources.join(totals, "src", "left").join(audit, "src", "left").select(
        "source", F.coalesce("given", zero).alias("source_rows"), F.coalesce("loaded", zero).alias("loaded_rows"),
        F.coalesce("stale_dates", zero).alias("stale_dates"), date_from_key("first_stale").alias("first_stale_date"),
        (F.coalesce("stale_dates", zero) == 0).alias("fresh"), "last_run_ok", "refreshed_at")


def published_facts(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Facts of a published snapshot with natural keys."""
    return W.facts_with_natural_keys(star(spark, root, version))
