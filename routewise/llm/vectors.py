"""Exact top-k search by inner product, with MaxScore pruning.

The components of a vector are its terms, and a shard of the vectors keeps one posting
list of values per component.  For each query the components are split by the most that
they can add to a score: the non-essential ones cannot lift a vector over the query's
k-th best score so far by more than half.  The essential lists are traversed for all
vectors; the others are looked up, strongest first, only for vectors that can still
compete.  The best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.session import materialize

SHARD = 1 << 15
PIECE = 1 << 12
QUERIES = 1 << 8
EXACT = 1 << 53


def as_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers as float64; missing components at the end are 0."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(sizes), width))
    matrix[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return matrix


def best_of(query: np.ndarray, vec: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids[vec], -score, query))
    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return order[place < k]


def search_shard(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) positions of the ``k`` best vectors of a shard for each query, whose own id is left out."""
    count = len(queries)
    postings = np.ascontiguousarray(vectors.T)
    found = np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0)
    threshold = np.full(count, -np.inf)
    for start in range(0, len(ids), PIECE):
        piece = postings[:, start:start + PIECE]
        ends = queries * piece.max(axis=1), queries * piece.min(axis=1)
        most = np.maximum(*ends)
        order = np.argsort(most, axis=1)
        ranked = np.take_along_axis(most, order, axis=1)
        within = np.cumsum(np.maximum(ranked, 0), axis=1) <= threshold[:, None] / 2
        optional = np.zeros(most.shape, bool)
        np.put_along_axis(optional, order, within, axis=1)
        scores = np.where(optional, 0, queries) @ piece
        scores[own[:, None] == ids[None, start:start + PIECE]] = -np.inf
        if scores.shape[1] >= k:
            # What k vectors reach at least is a threshold too.
            sure = np.partition(scores, -k, axis=1)[:, -k] + np.where(optional, np.minimum(*ends), 0).sum(axis=1)
            threshold = np.maximum(threshold, sure)
        left = np.where(within, ranked, 0).sum(axis=1)
        query, vec = np.nonzero((scores + left[:, None] >= threshold[:, None]) & (scores > -np.inf))
        score = scores[query, vec]
        for step in range(within.sum(axis=1).max(initial=0) - 1, -1, -1):
            probed = within[query, step]
            term = order[query, step]
            score = score + np.where(probed, queries[query, term] * piece[term, vec], 0)
            left = left - np.where(within[:, step], ranked[:, step], 0)
            competitive = score + left[query] >= threshold[query]
            query, vec, score = query[competitive], vec[competitive], score[competitive]
        found = tuple(map(np.concatenate, zip(found, (query, vec + start, score))))
        kept = best_of(*found, ids, k)
        found = tuple(c[kept] for c in found)
        full = np.flatnonzero(np.bincount(found[0], minlength=count) == k)
        threshold[full] = np.maximum(threshold[full], found[2][np.searchsorted(found[0], full, side="right") - 1])
    return found


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(vec_id, vector): components scaled and rounded down; vectors that are null or hold a null or non-finite component are left out."""
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(id_col).isNotNull() & finite).select(F.col(id_col).cast("bigint").alias("vec_id"), vector.alias("vector"))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: query_id, rank, vec_id, score.

    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers
    and do not depend on the order of addition.  Ties go to the smaller id; a query does
    not find its own id.  Vectors that are null or hold a null or non-finite component
    take no part; a shorter vector counts as followed by zeros.  Vectors that repeat an
    id are found one by one, while repeated queries count once.  An empty table on either
    side gives no rows.  Scores must stay below 2 ** 53, else the job fails.
    """
    asked, held = whole_vectors(queries, id_col, vector_col, scale).dropDuplicates(["vec_id"]), whole_vectors(vectors, id_col, vector_col, scale)
    asked = materialize(asked)
    shards, blocks = (max(1, -(-rows.count() // SHARD)) for rows in (held, asked))

    # Every block of queries meets every shard once; both are of bounded size.
    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        parts = []
        if len(asked) and len(held):
            width = max(int(pc.max(pc.list_value_length(t["vector"])).as_py()) for t in (asked, held))
            wanted, vectors = as_matrix(asked["vector"], width), as_matrix(held["vector"], width)
            if width * np.abs(wanted).max(initial=0) * np.abs(vectors).max(initial=0) >= EXACT:
                raise ValueError("components are too large for exact scores")
            own, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
            for at in range(0, len(own), QUERIES):
                query, vec, score = search_shard(wanted[at:at + QUERIES], own[at:at + QUERIES], vectors, ids, k)
                parts.append((own[at + query], ids[vec], score.astype("i8")))
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, "i8")] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    best = (dealt(asked, "block", blocks, "shard", shards).groupBy("block", "shard")
            .cogroup(dealt(held, "shard", shards, "block", blocks).groupBy("block", "shard"))
            .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
