"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from routewise.operators.warehouse import Star
from routewise.plans.warehouse_cache import star_for_inputs


def star_from_tables(spark: SparkSession, base_dir: str) -> Star:
    """The usage star over the accounts, search log and saves in ``base_dir``.

    Read from the published warehouse for exactly these input files, which
    is refreshed first when it does not exist yet.
    """
    return star_for_inputs(spark, base_dir)
