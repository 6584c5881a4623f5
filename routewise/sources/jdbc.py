"""Parallel extraction of an operational table from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewise import schemas


def id_bounds(spark: SparkSession, url: str, table: str, column: str = "id",
              properties: dict | None = None) -> tuple[int, int]:
    """MIN and MAX of the split column, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def scan_jdbc(spark: SparkSession, url: str, table: str, partitions: int = 64, column: str = "id",
              properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``, typed as declared.

    Each task issues one range query, so no single connection carries the table.
    """
    lo, hi = id_bounds(spark, url, table, column, properties)
    df = spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, partitions), properties=properties or {})
    declared = schemas.TABLES.get(table)
    if declared is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields if f.name in df.columns])
