"""The lasting warehouse behind the dashboards, refreshed only when its tables change.

OLAP questions read the star, not the logs.  Every folder of tables has one
warehouse under the configured shared folder, found again by later sessions.
Each snapshot notes the state of the input files it was made from; when that
state has changed, the next question refreshes the warehouse in place, so known
routes and users keep their keys.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from routewise.operators.warehouse import Star
from routewise.plans import refresh, snapshots
from routewise.session import lasting_dir
from routewise.sources.tables import read_table, table_path

INPUTS = ("search_history", "saved_routes", "users")


def input_state(spark: SparkSession, base_dir: str) -> str:
    """A code for the path, length and modification time of all input files; Spark lists them, none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(base_dir, t) for t in INPUTS])
    code = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    files, total = files.agg(F.count("*"), F.sum(code)).first()
    return f"{files}-{total}"


def warehouse_root(spark: SparkSession, base_dir: str) -> str:
    """Where the warehouse of the tables in ``base_dir`` is kept."""
    name = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:20]
    return f"{lasting_dir(spark)}/routewise/warehouses/{name}"


def star_for_inputs(spark: SparkSession, base_dir: str) -> Star:
    """The published star over the accounts, search log and saves in ``base_dir``."""
    root, state = warehouse_root(spark, base_dir), input_state(spark, base_dir)
    if not snapshots.made_from(spark, root, state):
        h, s, u = (read_table(spark, base_dir, t) for t in INPUTS)
        result = refresh.refresh_warehouse(spark, h, s, u, root, source=state)
        # Another job may have published the same state first; its snapshot is as good.
        if not result.success and not snapshots.made_from(spark, root, state):
            raise RuntimeError(f"warehouse refresh failed: {result.error}")
    return refresh.star(spark, root)
