import random

import numpy as np

from routewise.llm import passages
from routewise.llm.passages import remove_repeated_passages
from tests.llm.rows import ODD, documents


def plain(texts):
    """Kept bytes and counts by looking up every window of every text."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = {}
    for t in data.values():
        for p in range(len(t) - 399):
            seen[t[p:p + 400]] = seen.get(t[p:p + 400], 0) + 1
    out = {}
    for i, t in data.items():
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - 399):
            if seen[t[p:p + 400]] > 1:
                gone[p:p + 400] = True
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if t else 0
        out[i] = (len(t), int(gone.sum()), runs, bytes(b for b, g in zip(t, gone) if not g))
    return out


def corpus():
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abc dé") for _ in range(n))
    shared, other = text(700), text(380)
    texts = {i: t for i, t in ODD.items() if i != 12} | {i: text(rng.randrange(500)) + shared[rng.randrange(300):400 + rng.randrange(300)] + text(rng.randrange(500)) for i in range(100, 160)}
    texts |= {200: text(900), 201: shared + text(5) + shared, 202: "ab" * 600, 203: other + "x" + other, 204: "q" * 401, 205: "q" * 400}
    texts |= {206: texts[200], 207: texts[200][:450] + "#" + texts[200][451:], 208: shared[:399]}
    return texts


def check(spark, texts):
    rows = remove_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == plain(texts)


def test_every_repeated_window_is_removed(spark):
    check(spark, corpus())


def test_blocks_and_large_groups_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 300)
    monkeypatch.setattr(passages, "LARGEST_SORT", 3)
    check(spark, corpus())


def test_texts_without_windows(spark):
    check(spark, {1: "short", 2: None})
    assert remove_repeated_passages(documents(spark, {1: "a"}).where("doc_id < 0")).count() == 0
