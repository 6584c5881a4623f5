import io

import numpy as np
import pytest
import zstandard

from routewise.llm.packing import pack_documents, pack_windows, step_groups
from routewise.llm.token_files import FrameReader, read_token_files, write_frames, write_token_files
from routewise.llm.tokens import default_tokenizer, text_encoder
from routewise.session import scratch_path
from tests.llm.rows import ODD, documents


def whole(texts):
    """Ids by one call of the tokenizer for each whole text."""
    return {i: text_encoder(default_tokenizer()).tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_frames_round_trip_and_detect_damage():
    records = [(5, b"abcd" * 100), (6, b""), (9, b"\x00\x01\x02\x03")]
    out = io.BytesIO()
    assert write_frames(out, records) == (3, 404)
    data = out.getvalue()
    reader = FrameReader(io.BytesIO(data), len(data))
    assert [(int(i), reader.document(k)) for k, i in enumerate(reader.ids)] == records
    # Any Zstandard reader sees the concatenated data and skips both index frames.
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read() == b"".join(d for _, d in records)
    start = int(reader.starts[2])
    damaged = data[:start + 9] + bytes([data[start + 9] ^ 1]) + data[start + 10:]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        FrameReader(io.BytesIO(damaged), len(data)).document(2)


def test_token_files_hold_every_document_in_order(spark):
    folder = scratch_path(spark, "test-tokens")
    write_token_files(documents(spark, ODD), folder, default_tokenizer())
    rows = sorted(read_token_files(spark, folder).collect())
    at, want = 0, whole(ODD)
    assert [r.doc_id for r in rows] == sorted(ODD)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*want[r.doc_id], 1] and (r.start, r.n_tokens) == (at, len(ids))
        at += len(ids)


def test_empty_table_writes_an_empty_manifest(spark):
    folder = scratch_path(spark, "test-tokens")
    write_token_files(documents(spark, {1: "a"}).where("doc_id < 0"), folder, default_tokenizer())
    assert read_token_files(spark, folder).count() == 0


def test_windows_hold_each_token_once_and_are_full():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = rng.integers(1, 6000, rng.integers(0, 60)).tolist()
        windows = pack_windows(lengths)
        assert sum(sum(p[0] for p in pieces) != size for size, pieces in windows) <= 1
        spans = sorted((doc, at, at + n) for _, pieces in windows for n, doc, at in pieces)
        for doc, length in enumerate(lengths):
            own = [s[1:] for s in spans if s[0] == doc]
            assert own[0][0] == 0 and own[-1][1] == length and all(a[1] == b[0] for a, b in zip(own, own[1:]))


def test_step_groups_have_one_size_and_near_equal_cost():
    windows = pack_windows([900, 100, 4000, 700, 300, 60] * 200)
    groups = {}
    for (size, pieces), step in zip(windows, step_groups(windows, 1 << 14)):
        groups.setdefault(step, []).append((size, sum(p[0] ** 2 for p in pieces)))
    assert all(len({s for s, _ in g}) == 1 and len(g) * g[0][0] <= 1 << 14 for g in groups.values())
    cost = [sum(c for _, c in g) for g in groups.values() if len(g) * g[0][0] == 1 << 14 and g[0][0] == 4096]
    assert max(cost) < 1.5 * min(cost)


def test_packed_pieces_rebuild_every_document(spark):
    import zlib
    rows = pack_documents(documents(spark, ODD), default_tokenizer()).collect()
    ends, want = {}, whole(ODD)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.array([*want[r.doc_id], 2], "<u4")
        assert r.start == ends.get(r.doc_id, 0) and r.doc_tokens == len(ids)
        ends[r.doc_id] = r.start + r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.start:ends[r.doc_id]].tobytes())
    assert ends == {i: len(x) + 1 for i, x in want.items()}
    fill = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 4096
    assert pack_documents(documents(spark, {1: "a"}).where("doc_id < 0"), default_tokenizer()).count() == 0
