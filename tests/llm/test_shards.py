import itertools
import zlib

from routewise.llm.shards import assign_shards, cut_points, smallest_capacity
from tests.llm.rows import ODD, documents


def test_smallest_capacity_is_the_best_of_all_cuts():
    sizes = [5, 1, 8, 2, 2, 9, 0, 4, 7]
    for shards in (1, 2, 3, 4):
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
                   for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        assert smallest_capacity(sizes, shards) == best
        ends = [0, *cut_points(sizes, shards), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in itertools.pairwise(ends)) == best


def test_one_large_group_leaves_the_others_even():
    ends = [0, *cut_points([10] * 50 + [500] + [10] * 50, 5), 101]
    sizes = [sum(([10] * 50 + [500] + [10] * 50)[a:b]) for a, b in itertools.pairwise(ends)]
    assert max(sizes) == 500 and min(sizes) >= 200


def test_equal_texts_stay_together_and_slots_have_no_gaps(spark):
    texts = ODD | {100 + i: f"text {i % 70}" for i in range(300)} | {500 + i: "copy" for i in range(200)}
    rows = assign_shards(documents(spark, texts), 4).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    homes = {}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert homes.setdefault(text, r.shard) == r.shard
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, {1: "a", 2: "b"})
    rows = assign_shards(docs.union(docs), 2).collect()
    assert len(rows) == 4 and len({(r.shard, r.slot) for r in rows}) == 4
    assert assign_shards(docs.where("doc_id < 0"), 2).count() == 0
