"""Token-id files made of independent Zstandard frames, one per document.

Layout of a file: the documents' frames; a skippable frame holding their ids as
signed 64-bit integers; the seek table of the Zstandard seekable format, also a
skippable frame, with every frame's compressed size, plain size and checksum (low
half of its XXH64).  Any Zstandard tool decompresses the whole file; a reader that
wants some documents reads the tail, then only their frames.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.llm.tokens import text_encoder

IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
CHECKSUMS = 0x80
TEXTS_PER_CALL = 1024
DOCS_PER_BATCH = 1024


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_frames(out, records: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write (document id, data) records to an open file; returns their number and total data size."""
    packer = zstandard.ZstdCompressor(level=3)
    ids, table, total = [], [], 0
    for doc, data in records:
        frame = packer.compress(data)
        out.write(frame)
        ids.append(doc)
        table.append((len(frame), len(data), _checksum(data)))
        total += len(data)
    index = np.array(ids, "<i8").tobytes()
    out.write(struct.pack("<II", IDS_MAGIC, len(index)) + index)
    # The id frame is listed too, with no plain data, so that offsets add up.
    entries = np.array([*table, (len(index) + 8, 0, _checksum(b""))], ENTRY).tobytes()
    out.write(struct.pack("<II", TABLE_MAGIC, len(entries) + 9) + entries + struct.pack("<IBI", len(table) + 1, CHECKSUMS, SEEKABLE_MAGIC))
    return len(ids), total


class FrameReader:
    """Random access to the documents of one file (an open, seekable input)."""

    def __init__(self, file, size: int):
        self.file = file
        count, flags, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUMS:
            raise ValueError("the file does not end in a seek table with checksums")
        at = size - 9 - ENTRY.itemsize * count
        self.table = np.frombuffer(self._read(at, ENTRY.itemsize * count), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.table["packed"], dtype="i8")])
        self.ids = np.frombuffer(self._read(int(self.starts[count - 1]) + 8, int(self.table["packed"][-1]) - 8), "<i8")
        self.unpacker = zstandard.ZstdDecompressor()

    def _read(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def document(self, i: int) -> bytes:
        """Data of the i-th document; only its own frame is read and checked."""
        packed, plain, checksum = (int(x) for x in self.table[i])
        data = self.unpacker.decompress(self._read(int(self.starts[i]), packed), max_output_size=plain)
        if len(data) != plain or _checksum(data) != checksum:
            raise ValueError(f"document {self.ids[i]}: its frame is damaged")
        return data


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode whole texts, end each with ``end_id`` and write files of ascending document ids to ``folder``.

    Every attempt of a task writes a file of its own name; the manifest
    ``folder/manifest`` lists those of the attempts that counted.  A null text is
    empty (just the end id); repeated ids are written as often as they occur; an
    empty table gives an empty manifest.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = text_encoder(tokenizer), []

        def records():
            for batch in batches:
                for i in range(0, batch.num_rows, TEXTS_PER_CALL):
                    part = batch.slice(i, TEXTS_PER_CALL)
                    ids = part["doc_id"].to_pylist()
                    first.extend(ids[:1] if not first else [])
                    yield from zip(ids, encoder.encode(part["text"], end_id))

        rows = records()
        head = next(rows, None)
        if head is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        name = f"tokens-{uuid.uuid4().hex}.zst"
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            count, size = write_frames(out, (x for part in ([head], rows) for x in part))
        yield pa.RecordBatch.from_pydict({"file": [name], "first_doc": [first[0]], "docs": [count], "tokens": [size // 4]})

    (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "file string, first_doc bigint, docs bigint, tokens bigint").write.parquet(f"{folder.rstrip('/')}/manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids before it), n_tokens and ids (binary, little-endian)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name, at in ((r["file"], r["start"]) for b in batches for r in b.to_pylist()):
            path = f"{root}/{name}"
            with store.open_input_file(path) as file:
                reader = FrameReader(file, store.get_file_info(path).size)
                for i in range(0, len(reader.ids), DOCS_PER_BATCH):
                    data = [reader.document(k) for k in range(i, min(i + DOCS_PER_BATCH, len(reader.ids)))]
                    counts = np.array([len(x) // 4 for x in data], "i8")
                    starts = at + np.cumsum(counts) - counts
                    at += int(counts.sum())
                    yield pa.RecordBatch.from_arrays([pa.array(reader.ids[i:i + DOCS_PER_BATCH]), pa.array(starts), pa.array(counts),
                                                      pa.array(data, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    # One manifest row per file: the running total over them is small.
    before = F.sum("tokens").over(Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1))
    files = spark.read.parquet(f"{folder.rstrip('/')}/manifest").select("file", F.coalesce(before, F.lit(0)).alias("start"))
    return (files.repartition(spark.sparkContext.defaultParallelism * 2, "file")
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


