import math
import random
import re
from collections import Counter

from routewise.llm import ranking
from routewise.llm.ranking import rank_documents
from tests.llm.rows import ODD, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(texts, items, k):
    bags = [(i, Counter(terms(t))) for i, t in texts if terms(t)]
    count, length = len(bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    rows = []
    for item, text in items.items():
        found = []
        for doc, bag in bags:
            m = 100 - 90 + (90 * bag.total() * count) // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * ((10**9 * bag[t]) // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if bag[t])
            if score > 0:
                found.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


def items_table(spark, items):
    return spark.createDataFrame([(i, t, 5, "x") for i, t in items.items()], "item_id bigint, text string, m int, bag string")


def test_equals_scores_of_every_pair(spark, monkeypatch):
    rng = random.Random(8)
    words = ["the", "Great", "café", "CAFÉ", "x1", "42", "中文", "a_b", "naïve", "end\u0085of", "rare", "İs"]
    texts = ODD | {100 + i: rng.choice([" ", "-", "\n", "\x7f"]).join(rng.choices(words, range(12, 0, -1), k=rng.randrange(1, 12))) for i in range(300)}
    texts |= {500 + i: "the great x1" for i in range(40)} | {700: "rare rare rare"}
    items = {3: "The great, great café", 1: "x1 42 中文!", 2: None, 9: "", 5: "unseen", 4: "rare a b end of \u0085", 8: "THE GREAT X1"}
    want = expected(texts.items(), items, 10)
    docs = documents(spark, texts)
    assert sorted(map(tuple, rank_documents(docs, items_table(spark, items)).collect())) == want
    # The same in blocks of few items, each scored a few documents at a time.
    monkeypatch.setattr(ranking, "ITEM_BYTES", 30)
    monkeypatch.setattr(ranking, "SCORED_TOGETHER", 40)
    assert sorted(map(tuple, rank_documents(docs, items_table(spark, items)).collect())) == want


def test_repeated_rows_and_empty_tables(spark):
    docs, items = documents(spark, {1: "one two", 2: "one"}), items_table(spark, {1: "two"})
    assert [tuple(r)[:3] for r in rank_documents(docs.union(docs), items.union(items)).orderBy("rank").collect()] == [(1, 1, 1), (1, 2, 1)]
    assert rank_documents(docs.where("false"), items).count() == rank_documents(docs, items.where("false")).count() == 0
