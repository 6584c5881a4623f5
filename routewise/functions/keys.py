"""Distributed numbering of new rows (surrogate keys, new ids).

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, rows are spread over as many hash buckets of their own (unique)
ordering key as a shuffle has partitions, numbered within each bucket, and shifted by the sizes
of the buckets before them.  Only the per-bucket counts (at most ``buckets``
rows) are combined in one place.  The numbering is dense, starts above a
given value and depends only on the data and that number, so a rerun gives the
same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order_cols: list[str], out: str, start: Column | int = 0,
                buckets: int | None = None) -> DataFrame:
    """Add ``out`` = start + 1 .. start + n, unique per row.

    ``order_cols`` must identify rows uniquely; the order of numbers across
    buckets is open, within a bucket it follows ``order_cols``.
    """
    b = "_nr_bucket"
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_b = df.withColumn(b, F.pmod(F.xxhash64(*order_cols), F.lit(buckets)))
    local = with_b.withColumn("_nr_local", F.row_number().over(Window.partitionBy(b).orderBy(*order_cols)))
    counts = with_b.groupBy(b).agg(F.count(F.lit(1)).alias("_nr_n"))
    # At most `buckets` rows: the running total runs in one task by design.
    offsets = counts.select(b, (F.sum("_nr_n").over(
        Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1))).alias("_nr_off"))
    start_c = start if isinstance(start, Column) else F.lit(start)
    return (local.join(F.broadcast(offsets), b)
            .withColumn(out, (start_c + F.coalesce(F.col("_nr_off"), F.lit(0)) + F.col("_nr_local")).cast("bigint"))
            .drop(b, "_nr_local", "_nr_off"))


def max_or_zero(df: DataFrame, c: str) -> Column:
    """Scalar subquery: the largest value of ``c`` in ``df``, 0 when empty."""
    return df.select(F.coalesce(F.max(c).cast("bigint"), F.lit(0).cast("bigint"))).scalar()


def ordered_positions(df: DataFrame, order_col: str, out: str, width: int = 1 << 20, distinct: bool = False,
                      range_out: str | None = None) -> DataFrame:
    """Add ``out`` = 0-based position of each row in ascending ``order_col`` (integers).

    Rows are grouped into ranges of ``width`` consecutive values; each range is
    numbered on its own and shifted by the sizes of the ranges below it, so
    the only combined data is one count per range.  With ``distinct``, copies
    of whole rows are dropped first.  Whole rows are shuffled once, by range;
    ``range_out`` keeps the range, so that grouping by it needs no other shuffle.
    """
    r = "_op_range"
    in_range = F.floor(F.col(order_col) / F.lit(width)).alias(r)
    with_r = df.select("*", in_range)
    counted = df.select(order_col)
    if distinct:
        with_r = with_r.repartition(r).distinct()
        # Copies are told by a hash, so that counting them shuffles two numbers a row.
        counted = df.select(order_col, F.xxhash64(*df.columns)).distinct()
    local = with_r.withColumn("_op_local", F.row_number().over(Window.partitionBy(r).orderBy(order_col)) - 1)
    counts = counted.groupBy(in_range).agg(F.count(F.lit(1)).alias("_op_n"))
    # One row per value range: the running total is small by construction.
    offsets = counts.select(r, F.coalesce(F.sum("_op_n").over(
        Window.orderBy(r).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_op_off"))
    placed = (local.join(offsets, r).withColumn(out, (F.col("_op_off") + F.col("_op_local")).cast("bigint"))
              .drop("_op_local", "_op_off"))
    return placed.withColumnRenamed(r, range_out) if range_out else placed.drop(r)
