"""Merkle manifest of a dataset: one digest for all rows, and a proof for every row.

Rows are the leaves of one tree per language, whose roots are the leaves of the dataset's
tree.  Each level is one pass of window functions: lag and lead columns at fixed offsets,
masked by a node's slot and the length of its run, hold its siblings, and the first child
of every run hashes them all into the parent.  Runs never cross a stretch of FAN ** 4
nodes, so even a language with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.keys import ordered_positions
from routewise.llm.joins import broadcast_if_small
from routewise.session import materialize, scratch_path

FAN = 8
STRETCH = FAN ** 4


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: every value with its UTF-8 length, so that no two rows are written alike."""
    written = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(w).cast("string"), F.lit(":"), w), F.lit("-")) for w in written))


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add to each node (tree, size, at, node) the concatenated siblings before it (``left``) and after it (``right``).

    ``size`` is the number of nodes that the tree has on this level.
    """
    order = Window.partitionBy("tree", F.floor(F.col("at") / STRETCH)).orderBy("at")
    slot = F.col("at") % FAN
    run = F.least(F.lit(FAN), F.col("size") - F.col("at") + slot)
    before = [F.when(slot >= i, F.lag("node", i).over(order)).otherwise("") for i in range(FAN - 1, 0, -1)]
    after = [F.when(slot + i < run, F.lead("node", i).over(order)).otherwise("") for i in range(1, FAN)]
    return nodes.withColumns({"left": F.concat(*before), "right": F.concat(*after)})


def parents(level: DataFrame) -> DataFrame:
    """The next level.  A node that is alone on its level is a root and stays what it is."""
    return level.where(F.col("at") % FAN == 0).select(
        "tree", F.ceil(F.col("size") / FAN).alias("size"), F.floor(F.col("at") / FAN).alias("at"),
        F.when(F.col("size") == 1, F.col("node")).otherwise(digest(F.col("node"), F.col("right"))).alias("node"))


def grow(nodes: DataFrame, size: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels with their siblings, leaves first, and the roots, for trees of at most ``size`` leaves."""
    levels = []
    while size > 1:
        levels.append(with_siblings(nodes))
        nodes, size = materialize(parents(levels[-1])), -(-size // FAN)
    return levels, nodes


def no_steps() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Lead the paths of the roots (tree, at, path, other columns) down to the leaves.

    A path lists the siblings on the way up; levels on which a tree is a single node add none.
    """
    for level in reversed(levels):
        above = above.drop("node").withColumnsRenamed({"at": "run", "path": "rest"})
        step = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(no_steps())
        above = (level.withColumn("run", F.floor(F.col("at") / FAN)).join(above, ["tree", "run"])
                 .withColumn("path", F.concat(step, "rest")).drop("run", "rest", "left", "right", "size"))
    return above


def build_manifest(rows: DataFrame, group_col: str, id_col: str, value_cols: list[str], claimed: Column | None = None) -> DataFrame:
    """One row per row of ``rows``: id, ``leaf``, ``subroot``, ``root``, ``claimed`` and ``path``.

    Leaves are the digests of ``value_cols``.  Within a group (null first, then by
    bytes) they ascend by id; equal ids are ordered by their digests, so repeated rows
    are repeated leaves.  ``claimed`` is an optional digest of what a row is said to be
    (null: what it is), kept to be checked against the root; see ``fold``.  An empty
    table gives no rows.
    """
    spark = rows.sparkSession
    folder = scratch_path(spark, "manifest-leaves")
    leaf = leaf_digest(*map(F.col, value_cols))
    leaves = rows.select(F.col(group_col).alias("grouping"), F.col(id_col).alias("id"), leaf.alias("node"),
                         (F.lit(None).cast("string") if claimed is None else claimed).alias("claimed"))
    leaves.write.parquet(f"{folder}/digests")
    # A row's number within its sorted partition is the low part of its monotonic id.
    (spark.read.parquet(f"{folder}/digests").repartitionByRange("grouping", "id", "node").sortWithinPartitions("grouping", "id", "node")
     .withColumn("place", F.monotonically_increasing_id())
     .select("*", F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND(F.lit((1 << 33) - 1)).alias("row"))
     .drop("place").write.parquet(f"{folder}/sorted"))
    placed = spark.read.parquet(f"{folder}/sorted")
    # One row per sorted partition.
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"))
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    placed = placed.join(F.broadcast(offsets), "part").withColumn("number", F.col("before") + F.col("row"))
    # A tree is named by the number of its first leaf, which keeps the order of the groups.
    trees = materialize(placed.groupBy("grouping").agg(F.min("number").alias("tree"), F.count("*").alias("size")))
    largest, count = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    named = broadcast_if_small(trees.withColumnRenamed("grouping", "named"))
    nodes = (placed.join(named, F.col("grouping").eqNullSafe(F.col("named")))
             .select("tree", "size", (F.col("number") - F.col("tree")).alias("at"), "node", "id", "claimed"))
    levels, subroots = grow(nodes, largest)
    ranks = materialize(ordered_positions(subroots.select("tree", F.col("node").alias("subroot")), "tree", "rank"))
    top, roots = grow(ranks.select(F.lit(0).cast("bigint").alias("tree"), F.lit(count).alias("size"), F.col("rank").alias("at"), F.col("subroot").alias("node")), count)
    above = descend(top, roots.select("tree", "at", F.col("node").alias("root"), no_steps().alias("path")))
    above = ranks.join(above.select(F.col("at").alias("rank"), "root", "path"), "rank").select("tree", F.lit(0).cast("bigint").alias("at"), "subroot", "root", "path")
    found = descend(levels, above) if levels else nodes.join(above, ["tree", "at"])
    return found.select(F.col("id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "claimed", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["left"], below, step["right"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, leaf level first."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
