"""Atomic, versioned table snapshots on any Hadoop-compatible file system.

Parquet folders cannot be updated in place.  A snapshot is a numbered folder
holding one sub-folder per table; it becomes visible only when its commit
marker is written, after every table.  Readers take the newest committed
version, so a failed write leaves the previous snapshot readable.  One
writer at a time per root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMMIT = "_COMMITTED"
SOURCE = "_SOURCE-"
LOCATION = "_location"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def list_versions(spark: SparkSession, root: str, committed_only: bool = True) -> list[int]:
    """Version numbers under ``root``, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("v") and name[1:].isdigit()):
            continue
        if committed_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), COMMIT)):
            continue
        out.append(int(name[1:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    v = list_versions(spark, root)
    return v[-1] if v else None


def commit(spark: SparkSession, folder: str, source: str | None = None) -> None:
    """Make a version visible; ``source`` names the state of the input that it was made from."""
    fs, p, jvm = _fs(spark, folder)
    for name in ([SOURCE + source] if source else []) + [COMMIT]:
        fs.create(jvm.org.apache.hadoop.fs.Path(p, name), True).close()


def made_from(spark: SparkSession, root: str, source: str) -> bool:
    """Whether the newest committed version was made from this state of the input."""
    v = latest_version(spark, root)
    return v is not None and exists(spark, f"{version_path(root, v)}/{SOURCE}{source}")


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            partition_by: dict[str, list[str]] | None = None) -> int:
    """Write every table into a new version and commit it; returns the version.

    Versions already present, committed or not, are never reused, so a
    half-written folder from a failed run is simply skipped by readers.
    """
    version = (max(list_versions(spark, root, committed_only=False), default=0)) + 1
    folder = version_path(root, version)
    for name, df in tables.items():
        w = df.write.mode("errorifexists")
        parts = (partition_by or {}).get(name)
        if parts:
            w = w.partitionBy(*parts)
        w.parquet(f"{folder}/{name}")
    commit(spark, folder)
    return version


def start_from(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Commit tables stored elsewhere as the first version of a new ``root``, without copying them.

    They must stay in place for as long as that version is to be read.
    """
    if latest_version(spark, root) is None:
        publish(spark, root, {name + LOCATION: spark.createDataFrame([(path,)], "path string") for name, path in paths.items()})


def read(spark: SparkSession, root: str, table: str, version: int | None = None,
         schema=None) -> DataFrame:
    """One table of the newest committed snapshot (or of ``version``)."""
    v = latest_version(spark, root) if version is None else version
    if v is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    path = f"{version_path(root, v)}/{table}"
    if exists(spark, path + LOCATION):
        path = spark.read.parquet(path + LOCATION).first()["path"]
    return r.parquet(path)
