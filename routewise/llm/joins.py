"""Joins of wide documents with narrow results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(narrow: DataFrame, items: str | None = None) -> DataFrame:
    """Narrow rows go to every executor if they are few; else Spark shuffles both sides of their join.

    ``items`` names a list column whose entries count instead of the rows.
    """
    size = narrow.agg(F.coalesce(F.sum(F.size(items) if items else F.lit(1)), F.lit(0))).first()[0]
    return F.broadcast(narrow) if size <= BROADCAST_ROWS else narrow


def without_documents(docs: DataFrame, gone: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` less those whose id is in the first column of ``gone`` (already computed, as it is read twice)."""
    ids = gone.select(F.col(gone.columns[0]).alias("_gone_doc")).distinct()
    return docs.join(broadcast_if_small(ids), F.col(id_col) == F.col("_gone_doc"), "left_anti")
