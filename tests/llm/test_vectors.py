import random

import numpy as np

from routewise.llm import vectors
from routewise.llm.vectors import nearest_vectors, search_shard

SCHEMA = "vec_id bigint, embedding array<float>, shard int, vector string"


def expected(rows, queries, k):
    clean = [(i, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]) for i, v in rows
             if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    known = dict(clean)
    return sorted((q, rank, i, -s) for q in queries if q in known
                  for rank, (s, i) in enumerate(sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in clean if i != q)[:k], 1))


def test_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 90)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)]) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(40)]
    rows += [(400, None), (401, [0.1, None]), (402, [float("nan")] * 12), (403, [float("-inf")]), (404, []), (405, [0.5, -0.25]), (406, [0.0] * 12), (410, rows[0][1])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(4)
    got = nearest_vectors(table.where("vec_id % 5 = 0"), table, k=5).collect()
    assert sorted(map(tuple, got)) == expected(rows, [i for i, _ in rows if i % 5 == 0], 5)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0], 1, "x"), (1, [2.0], 1, "x"), (2, [-2.0], 1, "x")], SCHEMA)
    assert sorted(map(tuple, nearest_vectors(table.where("vec_id = 0"), table).collect())) == [(0, 1, 1, 131072), (0, 2, 2, -131072)]
    assert nearest_vectors(table.where("false"), table).count() == nearest_vectors(table, table.where("false")).count() == 0


def test_pruned_shard_search_is_exact(monkeypatch):
    monkeypatch.setattr(vectors, "PIECE", 64)
    rng = np.random.default_rng(1)
    for width, spread in ((3, 2), (24, 40), (64, 300)):
        held = np.floor(rng.normal(0, spread, (700, width)) * (rng.random((700, width)) < 0.6))
        ids = rng.permutation(700) + 10
        asked, own = held[:50], ids[:50]
        query, vec, score = search_shard(asked, own, held, ids, 4)
        for q in range(50):
            every = sorted((-s, i) for i, s in zip(ids.tolist(), (held @ asked[q]).tolist()) if i != own[q])[:4]
            assert [(-s, i) for s, i in zip(score[query == q].tolist(), ids[vec[query == q]].tolist())] == every
