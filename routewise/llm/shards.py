"""Deal documents into shards of nearly equal size without separating equal texts.

Equal texts hash to the same bin, and the bins are the ordered atomic groups.
The smallest shard capacity that lets the bins be cut into contiguous runs is
found by binary search with a greedy check; the cuts are then placed as evenly
as that capacity allows.  Only the bin sizes (at most ``bins`` numbers) reach
the driver; rows get their shard from a constant array of cut points.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.session import materialize

BINS = 1 << 16
CELLS = 1 << 10


def _ends(prefix: list[int], shards: int, capacity: int) -> list[int]:
    """Greedy cuts: each shard takes as many groups as fit; ``prefix`` starts with 0."""
    cuts, at = [], 0
    for _ in range(shards):
        at = bisect_right(prefix, prefix[at] + capacity) - 1
        cuts.append(at)
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Least capacity for which ``sizes``, in order, fit into ``shards`` contiguous runs."""
    prefix = [0, *accumulate(sizes)]
    low, high = max([0, *sizes, -(-prefix[-1] // shards)]), prefix[-1]
    while low < high:
        middle = (low + high) // 2
        if _ends(prefix, shards, middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Index after the last group of each shard but the last, at the smallest capacity.

    Each cut lies where the rest would divide most evenly, within the range that
    keeps this shard and all later ones inside the capacity.
    """
    prefix = [0, *accumulate(sizes)]
    capacity = smallest_capacity(sizes, shards)
    earliest, at = [], len(sizes)
    for _ in range(shards - 1):
        at = bisect_left(prefix, prefix[at] - capacity)
        earliest.append(at)
    cuts, at = [], 0
    for left, first in zip(range(shards, 1, -1), reversed(earliest)):
        last = bisect_right(prefix, prefix[at] + capacity) - 1
        even = prefix[at] + (prefix[-1] - prefix[at]) / left
        cut = bisect_left(prefix, even)
        if cut > at and even - prefix[cut - 1] < prefix[min(cut, len(sizes))] - even:
            cut -= 1
        at = min(max(cut, first, at), last)
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, size (UTF-8 bytes plus 1), CRC-32 of the text, shard and slot.

    Slots count from 0 without gaps in every shard.  A null text counts as empty.
    Repeated rows share a shard and get slots of their own; an empty table gives
    no rows; columns other than the id and the text are not looked at.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64(text), F.lit(BINS)).cast("int").alias("bin"))
    rows = materialize(rows)
    sizes = [0] * BINS
    for b, total in rows.groupBy("bin").agg(F.sum("size")).collect():
        sizes[b] = total
    cuts = F.lit(cut_points(sizes, shards)) if shards > 1 else F.array().cast("array<int>")
    cell = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CELLS))
    placed = rows.select("doc_id", "size", "text_crc32", cell.alias("cell"),
                         F.size(F.filter(cuts, lambda c: c <= F.col("bin"))).alias("shard"))
    # At most shards * CELLS rows: how many rows of a shard lie in earlier cells.
    before = placed.groupBy("shard", "cell").count().select("shard", "cell", F.coalesce(F.sum("count").over(
        Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    local = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")) - 1
    return (placed.withColumn("local", local).join(F.broadcast(before), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("local")).alias("slot")))
