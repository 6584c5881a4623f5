"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Distinct fingerprints are sorted by Gray rank, where neighbours differ in few bits,
and cut into blocks.  Consecutive fingerprints share a pattern on some bits; an upper
node holds the pattern its children share, each child only what it adds.  A search
adds up differences on the way down and drops a whole group once they exceed the
radius.  The blocks' own patterns form the top of the index and decide which blocks a
fingerprint must visit; each block is then searched in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.components import connected_components
from routewise.llm.joins import without_documents
from routewise.session import materialize

SEED = 42
FANOUT = 16
BLOCK = 1 << 16
QUERIES_PER_SEARCH = 1 << 12


def fingerprint(text: bytes, words: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text: a bit is set if most shingle hashes have it."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), "i8", len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    digest, view = xxhash.xxh64_intdigest, memoryview(joined)
    hashes = np.fromiter((digest(view[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())), "<u8", n)
    set_in = np.zeros(64, "i8")
    for i in range(0, n, 1 << 16):
        set_in += np.unpackbits(hashes[i:i + (1 << 16)].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(set_in * 2 > n, bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class PatternTree:
    """Search masked bit patterns, given in Gray order, within a Hamming radius."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray):
        levels = [(patterns, masks)]
        while len(levels[-1][0]) > FANOUT:
            pattern, mask = levels[-1]
            at = np.arange(0, len(pattern), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(pattern & mask, at), np.bitwise_and.reduceat(~pattern & mask, at)
            levels.append((ones, ones | zeros))
        self.levels = []
        for (pattern, mask), above in zip(levels, [*levels[1:], None]):
            shared = np.repeat(above[1], FANOUT)[:len(mask)] if above else np.uint64(0)
            self.levels.append((pattern, mask & ~shared))
        self.levels.reverse()

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs (query, pattern) that differ in at most ``radius`` of the pattern's bits."""
        top = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        differences = np.zeros(len(query), "u1")
        for depth, (pattern, own) in enumerate(self.levels):
            if depth:
                query, differences = np.repeat(query, FANOUT), np.repeat(differences, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < len(pattern)
                query, differences, node = query[inside], differences[inside], node[inside]
            differences = differences + np.bitwise_count((queries[query] ^ pattern[node]) & own[node])
            near = differences <= radius
            query, differences, node = query[near], differences[near], node[near]
        return query, node


def _spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link every node to the least node it is connected to by these links."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for side in (x, y):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _search_block(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links, by least document, among a block's fingerprints and to those visiting it."""
    codes, docs = rows["code"].to_numpy().view("u8"), rows["doc_id"].to_numpy()
    own = np.flatnonzero(rows["member"].to_numpy())
    own = own[np.argsort(gray_rank(codes[own]), kind="stable")]
    tree = PatternTree(codes[own], np.full(len(own), ~np.uint64(0)))
    a, b = np.empty(0, "i8"), np.empty(0, "i8")
    for i in range(0, len(codes), QUERIES_PER_SEARCH):
        query, found = tree.search(codes[i:i + QUERIES_PER_SEARCH], radius)
        x, y = docs[query + i], docs[own[found]]
        a, b = _spanning_links(np.concatenate([a, x[x != y]]), np.concatenate([b, y[x != y]]))
        a, b = a[a != b], b[a != b]
    return pd.DataFrame({"a": a, "b": b})


def _block_patterns(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block numbers in Gray order with the pattern each block shares: one row per BLOCK fingerprints."""
    shared = blocks.groupBy("block").agg(F.expr("bit_and(code)").alias("ones"), F.expr("bit_and(~code)").alias("zeros")).orderBy("block").toPandas()
    ones, zeros = (shared[c].to_numpy("i8").view("u8") for c in ("ones", "zeros"))
    return shared["block"].to_numpy(), ones, ones | zeros


def link_fingerprints(codes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between documents that connect all fingerprints at most ``radius`` bits apart.

    ``codes`` has one row per distinct fingerprint: code and doc_id, its least document.
    """
    rank = F.col("code")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        codes = codes.withColumn("rank", rank)
        rank = F.col("rank")
    # Signed order with the top bit flipped is the unsigned order of ranks.
    ordered = materialize(codes.withColumn("rank", F.col("rank").bitwiseXOR(F.lit(-1 << 63))))
    count = -(-ordered.count() // BLOCK)
    parts = [i / count for i in range(1, count)]
    limits = np.array(ordered.agg(F.percentile_approx("rank", parts, 100 * count)).first()[0] if parts else [], "i8")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.searchsorted(limits, batch["rank"].to_numpy()).astype("i4")
            yield pa.RecordBatch.from_arrays([batch["code"], batch["doc_id"], pa.array(block)], ["code", "doc_id", "block"])

    blocks = materialize(ordered.select("code", "doc_id", "rank").mapInArrow(place, "code bigint, doc_id bigint, block int"))
    numbers, patterns, masks = _block_patterns(blocks)
    if not len(numbers):
        return codes.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = PatternTree(patterns, masks)
        for batch in batches:
            code, doc, home = (batch[c].to_numpy() for c in ("code", "doc_id", "block"))
            for i in range(0, len(code), QUERIES_PER_SEARCH):
                part = slice(i, i + QUERIES_PER_SEARCH)
                query, found = top.search(code[part].view("u8"), radius)
                to, own = numbers[found], home[part][query]
                # A link between two blocks is found in the later one.
                keep = to >= own
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (to[keep], code[part][query[keep]], doc[part][query[keep]], to[keep] == own[keep])],
                                                 ["block", "code", "doc_id", "member"])

    return (blocks.mapInArrow(visit, "block int, code bigint, doc_id bigint, member boolean")
            .groupBy("block").applyInPandas(lambda rows: _search_block(rows, radius), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; a
    component is named after its smallest document.  Texts without words, null ones
    included, have fingerprint zero and are linked like any others.  Repeated rows
    come back as often as they occur; an empty table gives no rows.
    """
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(x.as_buffer().to_pybytes(), words) if x.is_valid else 0 for x in batch["text"]), "<u8", batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes.view("i8"))], ["doc_id", "code"])

    coded = materialize(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
                        .mapInArrow(fingerprints, "doc_id bigint, code bigint"))
    distinct = coded.groupBy("code").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(link_fingerprints(distinct, radius))
    named = (distinct.join(groups, F.col("doc_id") == F.col("node"), "left")
             .select("code", F.coalesce("component", "doc_id").alias("component_id")))
    return coded.join(named, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The smallest document of each group of near-duplicates, with all its columns."""
    groups = near_duplicates(docs, words, radius, id_col, text_col)
    return without_documents(docs, materialize(groups.where("doc_id != component_id").select("doc_id")), id_col)
