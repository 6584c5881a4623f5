"""Ranked lexical search over all documents, each different bag of words scored once.

A document is cut down to the words that the items ask for.  Documents with the same
counts of these words and the same length measure score alike for every item, so they
form one class; classes are told apart by grouping on the whole bag, which hashes and
then compares it.  Only classes are scored, and the best ones are expanded to their
documents in ascending order of id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.llm.joins import broadcast_if_small
from routewise.session import scratch_path

ITEM_BYTES = 1 << 24
SCORED_TOGETHER = 1 << 21

# ASCII letters and digits and everything beyond ASCII make up terms; A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text, repeats included."""
    return text.translate(TERM_BYTES).split()


def item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each item, in blocks of at most ITEM_BYTES of text or one item."""
    rows = items.select(F.col(item_col).alias("item"), F.col(text_col).cast("binary").alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    block: dict[int, set[bytes]] = {}
    size = 0
    # Rows that repeat an item follow each other.
    for row in rows.orderBy("item").toLocalIterator():
        if size + len(row.text) > ITEM_BYTES and row.item not in block and block:
            yield block
            block, size = {}, 0
        block.setdefault(row.item, set()).update(terms(bytes(row.text)))
        size += len(row.text)
    if block:
        yield block


def document_bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, bag): number of terms, and the known ones' numbers and counts as unsigned 32-bit integers, by number.

    ``docs`` has doc_id and text (binary).  Documents without terms are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.get
        for batch in batches:
            ids, sizes, bags = [], [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = terms(text.as_buffer().to_pybytes())
                if found:
                    numbers, counts = np.unique(np.array([i for i in map(known, found) if i is not None], "<u4"), return_counts=True)
                    ids.append(doc)
                    sizes.append(len(found))
                    bags.append(np.stack([numbers, counts.astype("<u4")]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    return docs.mapInArrow(count, "doc_id bigint, n bigint, bag binary")


def document_frequencies(bags: DataFrame) -> dict[int, int]:
    """Number of documents that hold each known term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, "i8")
        for batch in batches:
            numbers = [np.frombuffer(b, "<u4", len(b) // 8) for b in batch["bag"].to_pylist()]
            found = np.bincount(np.concatenate([np.zeros(0, "u4"), *numbers]).astype("i8"), minlength=len(total))
            found[:len(total)] += total
            total = found
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int64()), pa.array(total[term], pa.int64())], ["term", "df"])

    return dict(map(tuple, bags.select("bag").mapInArrow(count, "term bigint, df bigint").groupBy("term").agg(F.sum("df")).collect()))


def score_classes(classes: DataFrame, postings: list[np.ndarray], weights: np.ndarray, n_items: int, k: int) -> DataFrame:
    """(item, score, first_doc, m, bag): the ``k`` best classes of every item in each task, by score, then least document.

    ``classes`` has first_doc, m and bag; ``postings`` lists the items that hold each term.
    """
    lengths = np.array([len(p) for p in postings], "i8")
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    holders = np.concatenate([np.zeros(0, "i8"), *postings])

    def score(bags: list[bytes], m: np.ndarray) -> np.ndarray:
        sizes = np.array([len(b) // 8 for b in bags])
        term = np.concatenate([np.frombuffer(b, "<u4", len(b) // 8) for b in bags]).astype("i8")
        tf = np.concatenate([np.frombuffer(b, "<u4", offset=len(b) // 2) for b in bags]).astype("i8")
        owner = np.repeat(np.arange(len(bags)), sizes)
        impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[owner]))
        times = lengths[term]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        cell = np.repeat(owner * n_items, times) + holders[np.repeat(starts[term], times) + within]
        scores = np.zeros(len(bags) * n_items, "i8")
        np.add.at(scores, cell, np.repeat(impact, times))
        return scores.reshape(len(bags), n_items)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A document meets every posting at most once.
        step = max(1, SCORED_TOGETHER // max(n_items, len(holders)))
        top: list[list[tuple[int, int, int, bytes]]] = [[] for _ in range(n_items)]
        least = np.ones(n_items, "i8")
        for batch in batches:
            first, m, bags = batch["first_doc"].to_numpy(), batch["m"].to_numpy(), batch["bag"]
            for at in range(0, len(first), step):
                part = bags.slice(at, step).to_pylist()
                scores = score(part, m[at:at + step])
                # Equal scores may still win by their document.
                row, item = np.nonzero(scores >= least)
                order = np.lexsort((first[at + row], -scores[row, item], item))
                row, item = row[order], item[order]
                place = np.arange(len(item)) - np.searchsorted(item, item)
                for r, i in zip(row[place < k].tolist(), item[place < k].tolist()):
                    top[i].append((-int(scores[r, i]), int(first[at + r]), int(m[at + r]), part[r]))
                for i in np.unique(item).tolist():
                    top[i] = sorted(top[i])[:k]
                    if len(top[i]) == k:
                        least[i] = -top[i][-1][0]
        rows = [(i, -score, doc, m, bag) for i, found in enumerate(top) for score, doc, m, bag in found]
        for at in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[at:at + 1000])], ["item", "score", "first_doc", "m", "bag"])

    return classes.select("first_doc", "m", "bag").mapInArrow(best, "item bigint, score bigint, first_doc bigint, m bigint, bag binary")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every item: item_id, rank, doc_id, score.

    The score is a BM25 sum in whole numbers over the item's different terms: rare terms
    weigh more, repeats in a document count less and less, and long documents need more
    of them.  Equal scores are ranked by ascending doc_id; documents that share no term
    with an item are not ranked for it.  A null text has no terms.  Rows that repeat an
    item id are one item with the terms of all; documents that repeat an id are ranked
    one by one.  Items are read in blocks of bounded size, each of which passes over the
    documents once.  An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    folder = scratch_path(spark, "ranked-search")
    found = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for number, block in enumerate(item_blocks(items, item_col, item_text_col)):
        names = list(block)
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
        document_bags(texts, vocabulary).write.parquet(f"{folder}/{number}/bags")
        bags = spark.read.parquet(f"{folder}/{number}/bags")
        count, length = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not (count and vocabulary):
            continue
        frequency = document_frequencies(bags)
        weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * frequency.get(i, 0) + 1))) for i in range(len(vocabulary))], "i8")
        holders: list[list[int]] = [[] for _ in vocabulary]
        for i, name in enumerate(names):
            for term in block[name]:
                holders[vocabulary[term]].append(i)
        measured = bags.where(F.length("bag") > 0).withColumn("m", 10 + F.expr(f"(90 * n * {count}L) div {length}L"))
        classes = measured.groupBy("m", "bag").agg(F.min("doc_id").alias("first_doc"))
        order = [F.desc("score"), "first_doc"]
        scored = score_classes(classes, [np.array(h, "i8") for h in holders], weights, len(names), k)
        scored.withColumn("place", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("place") <= k) \
            .write.parquet(f"{folder}/{number}/classes")
        winners = spark.read.parquet(f"{folder}/{number}/classes")
        # No document beyond the first k of a class can be among the k best of an item.
        members = (measured.join(broadcast_if_small(winners.select("m", "bag").distinct()), ["m", "bag"])
                   .withColumn("place", F.row_number().over(Window.partitionBy("m", "bag").orderBy("doc_id"))).where(F.col("place") <= k)
                   .select("m", "bag", "doc_id"))
        ranked = (winners.select("item", "score", "m", "bag").join(members, ["m", "bag"])
                  .withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k))
        named = spark.createDataFrame(list(enumerate(names)), "item bigint, item_id bigint")
        ranked.join(named, "item").select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/{number}/ranked")
        found = found.union(spark.read.parquet(f"{folder}/{number}/ranked"))
    return found
