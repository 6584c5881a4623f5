"""Remove long byte strings that occur more than once, by distributed suffix sorting.

Every window of WINDOW bytes is assigned to the least of its inner GRAM-byte hashes,
which depends on the window alone, so equal windows meet under the same key.
Neighbouring windows with the same key form one context.  Contexts that are copies of
each other need no sorting.  The others go, key by key, through Spark's external sort to
tasks that order their suffixes by induction: first the suffixes that start at the
shared hash position, then, byte by byte to the left, those whose order follows from
the next byte and the order before, carrying the common-prefix lengths along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.session import scratch_path

WINDOW = 400
GRAM = 128
BLOCK = 1 << 20
PLACE_BITS = np.uint64(24)
SORTED_TOGETHER = 4096
LARGEST_SORT = 50_000
HOT_COPIES = 10_000


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from every position on, doubling the length in each step."""
    codes, length = (text.astype("u8") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while length < GRAM:
        left, right = codes[:-length], codes[length:]
        codes = (left * np.uint64(0xBF58476D1CE4E5B9)) ^ (right + (left >> np.uint64(29)))
        codes *= np.uint64(0x94D049BB133111EB)
        codes ^= codes >> np.uint64(32)
        length *= 2
    return codes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.full(-(-len(values) // width) * width, np.iinfo("u8").max, "u8")
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def contexts(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of a text: start, number of windows, offset of the shared position, key and content hash of each context."""
    for first in range(0, len(text) - WINDOW + 1, BLOCK):
        part = text[first:first + BLOCK + WINDOW - 1]
        codes = _gram_hashes(np.frombuffer(part, "u1"))
        placed = codes >> PLACE_BITS << PLACE_BITS | np.arange(len(codes), dtype="u8")
        least = _sliding_minimum(placed, WINDOW - GRAM + 1)
        start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        end = np.concatenate([start[1:], [len(least)]])
        place = (least[start] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype("i8")
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(part[a:b + WINDOW - 1]) for a, b in zip(start.tolist(), end.tolist())), "u8", len(start))
        yield start + first, end - start, place - start, (least[start] >> PLACE_BITS).astype("i8"), hashes.view("i8")


def repeated_windows(texts: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance from a context's place back to a window that another context has too; -1 if none.

    ``places`` holds the offset of the shared position in each context.
    """
    count, deepest = len(texts), int(places.max(initial=0))
    right = [t[p:p + WINDOW] for t, p in zip(texts, places.tolist())]
    order = np.array(sorted(range(count), key=right.__getitem__), "i8")
    rows = np.zeros((count, WINDOW + 1), "i2")
    lefts = np.full((count, deepest + 1), -1, "i2")
    for row, i in enumerate(order.tolist()):
        rows[row, :len(right[i])] = np.frombuffer(right[i], "u1")
        # A different mark for every row ends the common prefix where a context ends.
        rows[row, len(right[i]):] = -1 - row % 2
        lefts[i, 1:places[i] + 1] = np.frombuffer(texts[i], "u1", places[i])[::-1]
    common = np.zeros(count, "i8")
    common[1:] = (rows[1:] != rows[:-1]).argmax(axis=1)
    least, greatest = np.full(count, -1), np.full(count, -1)
    for distance in range(deepest + 1):
        if distance:
            byte = lefts[order, distance]
            moved = np.argsort(byte, kind="stable")
            byte = byte[moved]
            new = np.zeros(len(order), "i8")
            edges = [*np.flatnonzero(np.concatenate([[True], byte[1:] != byte[:-1]])).tolist(), len(byte)]
            for a, b in zip(edges, edges[1:]):
                if b - a > 1 and byte[a] >= 0:
                    own = moved[a:b]
                    new[a + 1:b] = 1 + np.minimum.reduceat(common[:own[-1] + 1], own[:-1] + 1)
            inside = int(np.searchsorted(byte, 0))
            order, common = order[moved][inside:], new[inside:]
        same = np.flatnonzero(common >= WINDOW)
        hit = order[np.union1d(same, same - 1)] if len(same) else same
        greatest[hit] = distance
        least[hit] = np.where(least[hit] < 0, distance, least[hit])
    return least, greatest


def _sort_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts arrive ordered by key; whole keys are sorted together."""
    held: list[dict] = []

    def result() -> pa.RecordBatch:
        places = np.array([r["place"] for r in held])
        least, greatest = repeated_windows([r["bytes"] for r in held], places)
        found = np.flatnonzero(least >= 0)
        return pa.RecordBatch.from_arrays([pa.array([held[i]["key"] for i in found], pa.int64()), pa.array([held[i]["hash"] for i in found], pa.int64()),
                                           pa.array(places[found] - greatest[found]), pa.array(places[found] - least[found] + WINDOW)], ["key", "hash", "first", "last"])

    for batch in batches:
        for row in batch.to_pylist():
            if len(held) >= SORTED_TOGETHER and row["key"] != held[-1]["key"]:
                yield result()
                held = []
            held.append(row)
    if held:
        yield result()


def _count_windows(rows: DataFrame) -> DataFrame:
    """The same outcome for keys with too many contexts for one task: their windows are hashed and counted."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            n = len(row["bytes"]) - WINDOW + 1
            codes = [xxhash.xxh3_128_digest(row["bytes"][i:i + WINDOW]) for i in range(n)]
            yield pa.RecordBatch.from_pydict({"code": codes, "key": [row["key"]] * n, "hash": [row["hash"]] * n, "at": list(range(n))})

    each = rows.mapInArrow(windows, "code binary, key bigint, hash bigint, at bigint")
    often = each.groupBy("code").count().where("count > 1").select("code")
    return each.join(often, "code").groupBy("key", "hash").agg(F.min("at").alias("first"), (F.max("at") + WINDOW).alias("last"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): byte ranges, possibly overlapping, of ``docs`` (doc_id, text as binary) that windows found elsewhere cover."""
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for columns in contexts(text.as_buffer().to_pybytes()):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), doc)), *map(pa.array, columns)],
                                                     ["doc_id", "start", "windows", "place", "key", "hash"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"].to_pylist()):
                data = text.as_buffer().to_pybytes()
                yield pa.RecordBatch.from_pylist([{"key": w["key"], "hash": w["hash"], "members": w["members"], "place": w["place"],
                                                   "bytes": data[w["start"]:w["start"] + w["windows"] + WINDOW - 1]} for w in wanted], wide)

    wide = pa.schema([("key", pa.int64()), ("hash", pa.int64()), ("members", pa.int64()), ("place", pa.int64()), ("bytes", pa.binary())])
    folder = scratch_path(spark, "contexts")
    docs.mapInArrow(cut, "doc_id bigint, start bigint, windows bigint, place bigint, key bigint, hash bigint").write.parquet(f"{folder}/all")
    every = spark.read.parquet(f"{folder}/all")
    (every.groupBy("key", "hash").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("doc_id", "start", "windows", "place")])
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    shared = distinct.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    (distinct.join(shared, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "hash", "members", "place", "start", "windows")).alias("wanted"))
     .write.parquet(f"{folder}/wanted"))
    # Both joins with the texts deal them by document, at every size; the narrow side is the one kept in memory.
    docs.join(spark.read.parquet(f"{folder}/wanted").hint("shuffle_hash"), "doc_id").select("text", "wanted").mapInArrow(
        read, "key bigint, hash bigint, members bigint, place bigint, bytes binary").write.parquet(f"{folder}/bytes")
    rows = spark.read.parquet(f"{folder}/bytes")
    ordered = rows.where(F.col("members") <= LARGEST_SORT).drop("members").repartition("key").sortWithinPartitions("key")
    found = ordered.mapInArrow(_sort_contexts, "key bigint, hash bigint, first bigint, last bigint")
    found = found.union(_count_windows(rows.where(F.col("members") > LARGEST_SORT)))
    whole = [F.lit(0).cast("bigint").alias("first"), (F.col("windows") + WINDOW - 1).alias("last")]
    # Contexts with very many copies are few, and would each meet in one task: their marks go to the copies.
    hot = distinct.where(F.col("copies") > HOT_COPIES).select("key", "hash", *whole)
    tagged = every.join(F.broadcast(hot), ["key", "hash"], "left")
    copied = distinct.where(F.col("copies").between(2, HOT_COPIES)).select("key", "hash", *whole)
    # A context may be both copied and partly found in others.
    marks = found.union(copied).groupBy("key", "hash").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    marked = tagged.where("first IS NULL").drop("first", "last").join(marks, ["key", "hash"]).unionByName(tagged.where("first IS NOT NULL"))
    return (marked.groupBy("doc_id")
            .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last")).alias("b"))).alias("spans")))


def _joined(spans: list[dict]) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for a, b in sorted((s["a"], s["b"]) for s in spans):
        if runs and a <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(b, runs[-1][1]))
        else:
            runs.append((a, b))
    return runs


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    Every byte covered by a WINDOW-byte string that starts at another place too, in the
    same or another document, is removed; all occurrences go.  A null text is empty;
    document ids must be unique; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    folder = scratch_path(docs.sparkSession, "repeated-spans")
    repeated_spans(texts).write.parquet(folder)
    spans = docs.sparkSession.read.parquet(folder).hint("shuffle_hash")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, own in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["spans"].to_pylist()):
                runs = _joined(own or [])
                ends = [0, *(x for run in runs for x in run), len(text)]
                rows.append((doc, len(text), sum(b - a for a, b in runs), len(runs), b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "doc_id", "left").mapInArrow(keep, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
