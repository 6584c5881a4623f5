import random
import re
from itertools import combinations

from routewise.llm.leaks import SHARE, STRETCH, drop_leaks, find_leaks
from tests.llm.rows import ODD, documents


def passage(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


def best_stretch(text: str, item: str) -> int:
    """Most words that agree in place in any aligned stretch of both texts."""
    a, b = (re.findall(r"[^\W_]+", t.lower()) for t in (text, item))
    n = min(STRETCH, len(b))
    return max((sum(x == y for x, y in zip(a[i:i + n], b[j:j + n])) for i in range(len(a)) for j in range(len(b) - n + 1)), default=0)


def test_copied_passages_are_found_despite_replaced_words(spark):
    draw = random.Random(5)
    items = {i: passage(draw, n) for i, n in enumerate((40, 30, 13, 9, 5))}
    texts = {}
    for i, item in items.items():
        replaced = ["other" if k % 8 == 6 else w for k, w in enumerate(item)]
        few = item[:12]
        for k, part in enumerate((item, replaced, few, [])):
            texts[10 * i + k] = " ".join(passage(draw, 20) + part + passage(draw, 20))
    texts[100] = " ".join(items[0]).upper().replace(" ", " - ")
    known = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, ""), (0, " ".join(items[0]))],
                                  "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.agreeing for r in find_leaks(documents(spark, texts), known).collect()}
    for (doc, item), agreeing in found.items():
        least = SHARE * min(STRETCH, len(items[item]))
        assert best_stretch(texts[doc], " ".join(items[item])) >= agreeing >= least
    # All are found whole and with every eighth word replaced; the item of five words has no eighth.
    assert {(10 * i + k, i) for i in range(5) for k in (0, 1)} | {(42, 4), (100, 0)} <= found.keys()
    assert not {doc for doc, _ in found} & {3, 13, 23, 33, 43}
    docs = documents(spark, texts)
    kept = drop_leaks(docs, known)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == texts.keys() - {doc for doc, _ in found}


def test_odd_texts_and_empty_tables(spark):
    docs = documents(spark, ODD)
    known = spark.createDataFrame([(1, "word " * 20), (2, None)], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs.union(docs), known).collect()] == [(2, 1)]
    assert find_leaks(docs.limit(0), known).count() == 0
    assert find_leaks(docs, known.limit(0)).count() == 0 and drop_leaks(docs, known.limit(0)).count() == len(ODD)


def test_every_allowed_replacement_is_found(spark):
    word = lambda i: "".join(chr(97 + (i // 26 ** k) % 26) for k in range(3)) + "x"
    items = {length: " ".join(word(length * 100 + i) for i in range(length)) for length in range(4, 14)}
    texts, want = {}, set()
    for length, text in items.items():
        allowed = 0 if length < 7 else length - -(-8 * length // 10)
        for k in range(allowed + 2):
            for gone in combinations(range(length), k):
                texts[len(texts)] = "some other text " + " ".join("new" if i in gone else w for i, w in enumerate(text.split())) + " and more"
                if k <= allowed and length >= 5:
                    want.add((len(texts) - 1, length))
    got = find_leaks(documents(spark, texts), spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_text_without_spaces(spark):
    items = spark.createDataFrame([(1, "今日はとても良い天気ですね"), (2, "ไปโรงเรียน")], "item_id bigint, text string")
    texts = {1: "昨日。今日はとても良い天気ですね、と言った", 2: "今日は雨です", 3: "เขาไปโรงเรียนแล้ว", 4: "今日はとても悪い天気ですね"}
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), items).collect()} == {(1, 1), (4, 1), (3, 2)}
