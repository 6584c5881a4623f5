"""Typed scans of the operational tables.

Every table is read with its declared schema, so a file whose columns have
other types fails at read time instead of being silently coerced, and only
the columns a query uses are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewise import schemas


def table_path(base_dir: str, table: str) -> str:
    """Location of one table under a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def scan_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Full scan of ``table`` stored at ``path`` with its declared schema."""
    # JSON texts of the tables may repeat a key; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(schemas.TABLES[table]).parquet(path)


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Typed scan of one table of a folder of Parquet tables."""
    return scan_table(spark, table_path(base_dir, table), table)


def read_tables(spark: SparkSession, base_dir: str, *tables: str) -> dict[str, DataFrame]:
    """Typed scans of several tables of one folder, by name."""
    return {t: read_table(spark, base_dir, t) for t in tables}


def scan_search_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search log as stored: every row once per occurrence, copies included."""
    return read_table(spark, base_dir, "search_history")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream_table(spark: SparkSession, base_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of new Parquet files, with its declared schema.

    A table stored as a folder streams that folder; a table stored as one
    file streams the files of ``base_dir`` matching its name.
    """
    r = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, table)
    if _is_dir(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{table}.parquet").parquet(base_dir.rstrip("/"))
