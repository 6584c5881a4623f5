"""Pack tokenised documents into training windows of several context sizes.

A document's full long windows come first; what is left of it goes to the shortest
context size that holds it.  Sizes are packed from the longest down: each window
opens with a document of its own size and its gap is filled from shorter ones, whole
where they fit, cut only to close the gap exactly.  Windows of equal size are then
dealt to step groups of the same token count and nearly the same attention cost.

Every task packs groups of documents of bounded total size, so nothing is shuffled
and a lost task repeats only its own part.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.tokens import text_encoder

SIZES = (256, 512, 1024, 2048, 4096)
STEP_TOKENS = 1 << 16
GROUP_TOKENS = 1 << 22
TEXTS_PER_CALL = 1024

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, context_size int, step_id bigint")

Piece = tuple[int, int, int]  # length, document number, start


def pack_windows(lengths: list[int], sizes: tuple[int, ...] = SIZES) -> list[tuple[int, list[Piece]]]:
    """Windows as (context size, pieces) that hold every token of documents of these lengths once.

    All windows are exactly full, but for at most one shorter than the smallest size.
    """
    longest = sizes[-1]
    windows, rest = [], []
    for doc, n in enumerate(lengths):
        windows += [(longest, [(longest, doc, at)]) for at in range(0, n - n % longest, longest)]
        if n % longest:
            rest.append((n % longest, doc, n - n % longest))
    rest.sort()
    left = sum(p[0] for p in rest)
    while rest:
        own = sizes[bisect_left(sizes, rest[-1][0])]
        # When too little is left for this size, the largest one that can be filled closes instead.
        size = own if left >= own else max((s for s in sizes if s <= left), default=own)
        pieces, gap = [], min(size, left)
        left -= gap
        while gap:
            i = bisect_right(rest, (gap, len(lengths), 0)) - 1
            if i >= 0 and (pieces or rest[-1][0] > gap):
                piece = rest.pop(i)
            elif not pieces and rest[-1][0] <= gap:
                piece = rest.pop()
            else:
                n, doc, at = rest.pop(0)
                piece = (gap, doc, at)
                insort(rest, (n - gap, doc, at + gap))
            pieces.append(piece)
            gap -= piece[0]
        windows.append((size, pieces))
    return windows


def step_groups(windows: list[tuple[int, list[Piece]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Step number of each window: one context size and equal tokens a step, costly and cheap windows mixed."""
    steps, first = [0] * len(windows), 0
    for size in sorted({size for size, _ in windows}):
        own = [i for i, w in enumerate(windows) if w[0] == size]
        own.sort(key=lambda i: -sum(p[0] ** 2 for p in windows[i][1]))
        count = -(-len(own) * size // step_tokens)
        for rank, i in enumerate(own):
            lap, at = divmod(rank, count)
            steps[i] = first + (count - 1 - at if lap % 2 else at)
        first += count
    return steps


def _pack_group(docs: list[int], data: list[bytes], base: int) -> pa.RecordBatch:
    lengths = [len(x) // 4 for x in data]
    windows = pack_windows(lengths)
    rows = []
    for i, ((size, pieces), step) in enumerate(zip(windows, step_groups(windows))):
        at = 0
        for n, doc, start in pieces:
            rows.append((docs[doc], start, n, zlib.crc32(memoryview(data[doc])[4 * start:4 * (start + n)]), lengths[doc],
                         base + i, at, size, base + step))
            at += n
    kinds = [*[pa.int64()] * 7, pa.int32(), pa.int64()]
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: where its ids lie in the document and in which sequence, at which offset.

    Texts are encoded whole and end in ``end_id``; a null text is just that id.
    Repeated rows are packed as often as they occur; an empty table gives no rows.
    Sequence and step ids are unique, not gapless.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        base, docs_, data, held = TaskContext.get().partitionId() << 40, [], [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(i, TEXTS_PER_CALL)
                ids = encoder.encode(part["text"], end_id)
                docs_ += part["doc_id"].to_pylist()
                data += ids
                held += sum(map(len, ids)) // 4
                if held >= GROUP_TOKENS:
                    yield _pack_group(docs_, data, base)
                    base, docs_, data, held = base + held, [], [], 0
        if docs_:
            yield _pack_group(docs_, data, base)

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(pack, SCHEMA))
