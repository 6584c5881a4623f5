import random

from pyspark.sql import functions as F

from routewise.llm.lines import drop_repeated_lines, edit_distance, line_families, repeated_lines, similar_lines
from tests.llm.rows import ODD, documents


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        i = rng.randrange(len(line))
        line = line[:i] + rng.choice(["", "é", "ab", "b"]) + line[i + rng.randrange(2):]
    return line


def test_bit_parallel_distance(spark):
    rng = random.Random(2)
    for edits in (1, 2, 4):
        pairs = []
        while len(pairs) < 300:
            a = "".join(rng.choice("abé") for _ in range(rng.randrange(edits + 1, 20)))
            b = edited(rng, a, rng.randrange(edits + 2))
            if len(b) > edits and abs(len(a) - len(b)) <= edits:
                pairs.append((a, b))
        table = spark.createDataFrame(pairs, "a string, b string").select("a", "b", F.split("a", "").alias("x"), F.split("b", "").alias("y"))
        for r in table.withColumn("d", edit_distance(F.col("x"), F.col("y"), edits)).collect():
            want = distance(r.a, r.b)
            assert (r.d == want) if want <= edits else (r.d > edits), r


def test_join_finds_every_near_pair(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choice("abcd ") for _ in range(rng.randrange(16, 40))) for _ in range(60)]
    lines += [edited(rng, rng.choice(lines), rng.randrange(4)) for _ in range(240)]
    lines = sorted({x for x in lines if len(x) >= 16})
    for edits in (1, 2):
        table = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
        want = {(i, j) for i, a in enumerate(lines) for j, b in enumerate(lines)
                if i != j and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits}
        assert want and sorted(map(tuple, similar_lines(table, edits).collect())) == sorted(want)


def test_families_hold_every_pair_one_edit_apart_once(spark):
    rng = random.Random(6)
    lines = ["".join(rng.choice("ab ") for _ in range(rng.randrange(16, 24))) for _ in range(30)] + ["a" * n for n in range(16, 20)]
    lines += ["x" * 70 + "".join(rng.choice("ab") for _ in range(3)) + "é" * 50 for _ in range(6)]
    lines += [edited(rng, rng.choice(lines), 1) for _ in range(250)] + [f"one family that differs in {chr(65 + i)} only" for i in range(200)]
    lines = sorted({x for x in lines if len(x) >= 16})
    want = {(i, j) for i, a in enumerate(lines) for j, b in enumerate(lines[:i])
            if abs(len(a) - len(b)) <= 1 and sum(x != y for x, y in zip(a, b)) < 40 and distance(a, b) == 1}
    families = {}
    for r in line_families(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")).collect():
        families.setdefault(r.family, []).append(r.line_id)
    pairs = [(i, j) for members in families.values() for i in members for j in members if i > j]
    assert len(pairs) == len(set(pairs)) and set(pairs) == want


def test_only_frequent_lines_are_removed_and_the_first_stays(spark):
    often, rare = "A footer that many pages carry, no. 1", "A line that only three pages carry."
    texts = ODD | {100 + i: f"own line of page {i * 7919}\n{often}\n\n{often}" for i in range(5)}
    texts |= {200: often.replace("1", "2"), 201: f"{rare}\n{rare}", 202: rare}
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in repeated_lines(docs).collect()}
    assert set(got) == set(texts)
    assert got[100].removed == [3] and got[101].removed == [1, 3] and got[200].removed == [0]
    assert (got[100].n_links, got[200].n_links, got[201].n_links, got[7].n_lines) == (1, 1, 0, 0)
    assert all(not got[i].removed for i in [*ODD, 201, 202])
    clean = drop_repeated_lines(docs)
    rows = {r.doc_id: r for r in clean.collect()}
    assert clean.columns == docs.columns and set(rows) == set(texts) - {200}
    assert rows[101].text == "own line of page 7919\n" and rows[100].text.count(often) == 1
    assert all(rows[i].text == t for i, t in ODD.items())


def test_empty_table(spark):
    assert repeated_lines(documents(spark, {1: "a"}).where("doc_id < 0")).count() == 0


def test_lines_of_few_documents_have_a_class(spark):
    pair, near = "A line that only two pages carry.", "A line that only two pages carry!"
    texts = {1: f"{pair}\nown line of the first page", 2: f"second page\n{pair}", 3: near, 4: near[:-1] + "!!", 5: "short\n\nno. 5", 6: "short\n", 7: None}
    got = {r.doc_id: {c.at: c.class_id for c in r.classes} for r in repeated_lines(documents(spark, texts)).collect()}
    assert {i: list(c) for i, c in got.items()} == {1: [0], 2: [1], 3: [0], 4: [0], 5: [0], 6: [0], 7: []}
    # Copies and near copies are one class, also where only a third line links them.
    assert got[1][0] == got[2][1] == got[3][0] == got[4][0] != got[5][0] == got[6][0]
