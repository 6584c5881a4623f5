"""Connected components of a large graph by alternating star steps.

Each round points the neighbours of a node at the smallest of them, first the
larger neighbours, then the others, until every component is a star around its
smallest node.  A node's minimum is aggregated before it is joined back, so a node
with very many links is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.session import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One step over links (a, b) with a > b: all neighbours of a node move to its least one."""
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    joined = both.join(least, "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), "m") if larger else \
        joined.select(F.col("b").alias("a"), "m").union(least)
    return moved.where("a > m").select("a", F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a, b), the component being its smallest node.

    Loops and repeated links are harmless; nodes that are their own component are left out.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, stars = now, materialize(_star(_star(stars, True), False))
