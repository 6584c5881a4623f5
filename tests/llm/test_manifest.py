import hashlib
import random

from pyspark.sql import functions as F

from routewise.llm.manifest import build_manifest, fold, leaf_digest, proof_digest

VALUES = ["doc_id", "source", "lang", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in VALUES))


def tree(nodes):
    """Root of a list of digests, and for each of them the siblings on its way up."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for j in run:
                for i in owners[j]:
                    paths[i] += [nodes[k] for k in run if k != j]
        nodes, owners = [sha(*(nodes[k] for k in run)) for run in runs], [[i for k in run for i in owners[k]] for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(r) for r in sorted(groups[g], key=lambda r: (r["doc_id"], leaf(r)))]) for g in order}
    root, tops = tree([trees[g][0] for g in order])
    return sorted((r["doc_id"], leaf(r), trees[g][0], root, sha(*path, *top))
                  for g, top in zip(order, tops) for r, path in zip(sorted(groups[g], key=lambda r: (r["doc_id"], leaf(r))), trees[g][1]))


def manifest(spark, rows):
    table = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, text string, tree bigint, at int, node string").repartition(5)
    return table, build_manifest(table, "lang", "doc_id", VALUES, F.when(F.col("doc_id") % 2 == 0, leaf_digest(*map(F.col, VALUES[:-1]), F.upper("text"))))


def test_equals_a_tree_built_in_memory(spark):
    rng = random.Random(5)
    sizes = {None: 1, "": 2, "de": 9, "en": 600, "é": 65, "fr": 8, "x1": 3, "x2": 1, "x3": 1, "x4": 1}
    ids = iter(rng.sample(range(10_000), 1000))
    rows = [dict(doc_id=next(ids), source=rng.choice([None, "web", ""]), lang=lang, text=rng.choice([None, "", "Ä b", "a" * 9000, "b\n"]), tree=1, at=2, node="z")
            for lang, n in sizes.items() for _ in range(n)]
    rows += rows[50:53]
    table, got = manifest(spark, rows)
    got = got.withColumns({"proof": proof_digest(F.col("path")), "true": fold(F.col("leaf"), F.col("path")),
                           "claim": fold(F.coalesce("claimed", "leaf"), F.col("path"))}).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)
    text = {r["doc_id"]: r["text"] for r in rows}
    for r in got:
        assert r.true == r.root
        changed = r.doc_id % 2 == 0 and text[r.doc_id] is not None and text[r.doc_id] != text[r.doc_id].upper()
        assert (r.claim == r.root) == (not changed)


def test_one_row_and_none(spark):
    row = dict(doc_id=4, source=None, lang=None, text="a", tree=None, at=None, node=None)
    table, got = manifest(spark, [row])
    assert [(r.leaf, r.subroot, r.root, r.path) for r in got.collect()] == [(leaf(row),) * 3 + ([],)]
    assert build_manifest(table.where("false"), "lang", "doc_id", VALUES).count() == 0


def test_stretches_and_levels_of_a_large_group(spark):
    rows = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"), F.lit("t").alias("text"))
    got = build_manifest(rows, "lang", "doc_id", VALUES).withColumn("proof", proof_digest(F.col("path")))
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got.collect()) == expected(
        [dict(doc_id=i, source="s", lang="en", text="t") for i in range(9000)])
