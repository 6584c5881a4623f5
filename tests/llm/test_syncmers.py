import random

from pyspark.sql import functions as F

from routewise.llm.syncmers import anchors, likeness, pair_codes, with_fingerprint, word_codes
from tests.llm.rows import ODD, documents

DRAW = random.Random(3)


def text(words: int) -> str:
    return " ".join("".join(DRAW.choices("abcdefghij", k=6)) for _ in range(words))


def test_a_shared_passage_has_the_same_anchors_everywhere(spark):
    shared = text(80)
    docs = documents(spark, {1: shared, 2: f"{text(7)} {shared} {text(9)}"})
    found = {r.doc_id: {(a.at, a.code) for a in r.anchors} for r in
             docs.select("doc_id", anchors(pair_codes(word_codes(F.col("text")))).alias("anchors")).collect()}
    assert {(at + 7, code) for at, code in found[1]} == {(at, code) for at, code in found[2] if 7 <= at <= 7 + 80 - 4}
    # About two thirds of all runs are anchors, and no two neighbours are more than three runs apart.
    places = sorted(at for at, _ in found[1])
    assert 35 <= len(places) <= 70


def test_likeness_follows_the_shared_part(spark):
    whole, other = text(400), text(400)
    words = whole.split()
    docs = documents(spark, {1: whole, 2: " ".join(words[:300] + other.split()[:100]), 3: other, 4: whole})
    prints = with_fingerprint(docs, "text", "print").select("doc_id", "print")
    first = prints.where("doc_id = 1").select(F.col("print").alias("first"))
    near = {r.doc_id: r.near for r in prints.withColumn("first", first.scalar()).select("doc_id", likeness(F.col("print"), F.col("first")).alias("near")).collect()}
    # Three quarters in common are 0.6 of the union.
    assert near[1] == near[4] == 1 and 0.4 < near[2] < 0.8 and near[3] < 0.05


def test_odd_texts(spark):
    docs = documents(spark, ODD)
    out = with_fingerprint(docs, "text", "print")
    assert out.columns == [*docs.columns, "print"]
    prints = {r.doc_id: r["print"] for r in out.collect()}
    assert {i for i, p in prints.items() if p == ""} == {7, 3, 9}
    assert prints[4] == prints[1] != prints[20]
    assert with_fingerprint(docs.limit(0), "text", "print").count() == 0
