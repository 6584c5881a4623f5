"""Bring tables written in older layouts to the current one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from routewise.operators.catalog import conform_comments, conform_routes

CONFORMERS = {"routes": conform_routes, "comments": conform_comments}


def conform_schema(parts: list[DataFrame], table: str) -> DataFrame:
    """Union of table parts in any layout, each upgraded to the current one (defaults filled)."""
    fix = CONFORMERS[table]
    return reduce(lambda a, b: a.unionByName(b), [fix(p) for p in parts])
