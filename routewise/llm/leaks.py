"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words under the ones of a fixed mask and ignores those under its
zeros, so a passage still hits where single words were replaced.  Hashes of documents
and benchmark items are joined; around each hit the two texts are compared word by
word, and a stretch that mostly agrees is a leak.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.llm.joins import without_documents
from routewise.session import materialize

STRETCH = 13
SHARE = 0.8
# Wherever a stretch of 7 to 13 words has the replaced words that SHARE allows, one of these masks misses them all.
MASKS = ("11111", "110111", "111011", "11010011")
# Shorter items must be found whole; those under LEAST_WORDS are too short to tell a leak from chance.
WHOLE_BELOW = 7
LEAST_WORDS = 5
TEXTS_PER_CALL = 500
SPAN = max(map(len, MASKS))
AROUND = 2 * (STRETCH - 1) + SPAN
FILTER_SEEDS = 4_000_000
FILTER_BITS = 27
FACTOR = np.uint64(0x9E3779B97F4A7C15)


# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces.
UNSPACED = r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"


def words(text: Column) -> Column:
    """Hashes of the lower-case letter and digit runs of a text; characters of unspaced scripts are words of their own."""
    between = r"[^\p{L}\p{N}]+"
    spaced, unspaced = (F.split(F.lower(text), p) for p in (between, f"{between}|(?<={UNSPACED})|(?={UNSPACED})"))
    runs = F.filter(F.when(F.rlike(text, F.lit(UNSPACED)), unspaced).otherwise(spaced), lambda w: w != "")
    return F.transform(runs, lambda w: F.xxhash64(w))


def seed_hashes(codes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the masked words from every position on."""
    n = max(0, len(codes) - len(mask) + 1)
    seeds = np.full(n, len(mask), "u8")
    for i, bit in enumerate(mask):
        if bit == "1":
            seeds = (seeds ^ codes[i:i + n]) * FACTOR
            seeds ^= seeds >> np.uint64(29)
    return seeds


def _seeds(texts: DataFrame, filled: np.ndarray | None, gap: int) -> DataFrame:
    """Rows (id, seed, around): every seed, or those that may be in ``filled``, with the words around it.

    ``gap`` stands for words beyond either end of the text.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None
        if filled is not None:
            bits = np.zeros(1 << FILTER_BITS >> 3, "u1")
            places = filled >> np.uint64(64 - FILTER_BITS)
            np.bitwise_or.at(bits, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype("u1"))
        for batch in (b.slice(i, TEXTS_PER_CALL) for b in batches for i in range(0, b.num_rows, TEXTS_PER_CALL)):
            lists = batch["words"]
            ends = lists.offsets.to_numpy().astype("i8") - lists.offsets[0].as_py()
            codes = lists.flatten().to_numpy().view("u8")
            # Texts stand apart by a stretch of gaps, so that no window reaches into the next one.
            sizes = np.diff(ends)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            spaced = np.full(len(codes) + AROUND * (len(sizes) + 1), gap, "i8").view("u8")
            home = np.arange(len(codes)) + AROUND * (owner + 1)
            spaced[home] = codes
            last = AROUND * np.arange(1, len(sizes) + 1) + ends[1:]
            for mask in MASKS:
                seeds = seed_hashes(spaced, mask)[home]
                inside = home + len(mask) <= last[owner]
                if bits is not None:
                    place = seeds >> np.uint64(64 - FILTER_BITS)
                    inside &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype("u1") & 1).astype(bool)
                at = np.flatnonzero(inside)
                for i in range(0, len(at), 1 << 14):
                    hits = at[i:i + (1 << 14)]
                    around = spaced[home[hits][:, None] + np.arange(1 - STRETCH, AROUND + 1 - STRETCH)].view("i8")
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(pa.array(owner[hits])), pa.array(seeds[hits].view("i8")),
                         pa.ListArray.from_arrays(np.arange(0, around.size + 1, AROUND, dtype="i4"), around.ravel())], ["id", "seed", "around"])

    return texts.mapInArrow(find, "id bigint, seed bigint, around array<bigint>")


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id and agreeing, the best stretch's equal words.

    A leak is a stretch of STRETCH words, or a whole shorter item, in which at least
    SHARE of the words agree in place.  Items under seven words must be held whole; those
    under five are too short to tell a leak from chance.  Null and empty texts hold nothing and are no leaks; repeated rows
    count once; an empty table on either side gives no rows.
    """
    known = items.select(F.col(item_col).cast("bigint").alias("id"), words(F.col(item_text_col)).alias("words")).where("words IS NOT NULL")
    lengths = known.groupBy("id").agg(F.max(F.size("words")).alias("length")).where(F.col("length") >= LEAST_WORDS)
    index = materialize(_seeds(known, None, 1).join(lengths, "id").select(F.col("id").alias("item_id"), "seed", F.col("around").alias("theirs"), "length"))
    seeds = index.select("seed").distinct()
    # A benchmark too large to filter by goes to the join unfiltered.
    filled = seeds.toPandas()["seed"].to_numpy("i8").view("u8") if seeds.count() <= FILTER_SEEDS else None
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), words(F.col(text_col)).alias("words")).where("words IS NOT NULL")
    hits = _seeds(texts, filled, 0).join(index, "seed")
    stretch = F.least(F.lit(STRETCH), F.col("length"))
    equal = F.zip_with("around", "theirs", lambda a, b: F.when(a == b, 1).otherwise(0))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.lit(AROUND + 1) - stretch), lambda i: F.aggregate(
        F.slice("equal", i, stretch), F.lit(0), lambda n, e: n + e)))
    return (hits.withColumn("equal", equal).select(F.col("id").alias("doc_id"), "item_id", best.alias("agreeing"),
                                               F.when(F.col("length") < WHOLE_BELOW, F.col("length")).otherwise(SHARE * stretch).alias("wanted"))
            .where(F.col("agreeing") >= F.col("wanted")).groupBy("doc_id", "item_id").agg(F.max("agreeing").alias("agreeing")))


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return without_documents(docs, materialize(find_leaks(docs, items, id_col, text_col).select("doc_id")), id_col)
