import numpy as np
import xxhash

from routewise.llm.components import connected_components
from routewise.llm.simhash import PatternTree, fingerprint, gray_rank, link_fingerprints, near_duplicates
from tests.llm.rows import ODD, documents


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
             .replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, near):
    """Least member of each node's component, by plain search."""
    name = {}
    for start in sorted(nodes):
        todo = [start] if start not in name else []
        while todo:
            x = todo.pop()
            if x not in name:
                name[x] = start
                todo += [y for y in nodes if y not in name and near(x, y)]
    return name


def clustered_codes(n):
    """Codes with many close ones: some random, the others a few bits away from an earlier one."""
    rng, codes = np.random.default_rng(5), []
    for i in range(n):
        code = int(rng.integers(0, 1 << 63)) * 2 + int(rng.integers(2)) if i % 4 == 0 else codes[rng.integers(len(codes))]
        for b in rng.integers(0, 64, 0 if i % 4 == 0 else rng.integers(0, 4)):
            code ^= 1 << int(b)
        codes.append(code)
    return sorted(set(codes))


def test_fingerprints_match_a_plain_count():
    for text in [*ODD.values(), "One two THREE four", "É É e", "a\x0bb\x0cc d", "two words"]:
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_tree_search_finds_exactly_the_near_codes():
    codes = np.array(clustered_codes(1500), "u8")
    codes = codes[np.argsort(gray_rank(codes))]
    query, found = PatternTree(codes, np.full(len(codes), ~np.uint64(0))).search(codes, 2)
    distance = np.bitwise_count(codes[:, None] ^ codes[None, :])
    assert sorted(zip(query.tolist(), found.tolist())) == [tuple(x) for x in np.argwhere(distance <= 2).tolist()]


def test_links_connect_all_near_codes_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("routewise.llm.simhash.BLOCK", 60)
    codes = clustered_codes(800)
    table = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c, i) for i, c in enumerate(codes)], "code bigint, doc_id bigint")
    got = dict(connected_components(link_fingerprints(table, 2)).collect())
    want = components(range(len(codes)), lambda x, y: (codes[x] ^ codes[y]).bit_count() <= 2)
    assert {i: got.get(i, i) for i in want} == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(5, 5), (200, 200)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**{i: 0 for i in range(1, 61)}, **{100 + i: 100 for i in range(1, 40)}}


def test_near_duplicates_of_odd_texts(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = ODD | {40: base, 41: base.replace("w7 ", "w8 "), 42: base}
    rows = near_duplicates(documents(spark, texts)).collect()
    codes = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = components(texts, lambda x, y: (codes[x] ^ codes[y]).bit_count() <= 2)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{codes[i]:016x}", want[i]) for i in texts}
    assert want[42] == 40 and want[9] == want[7] == 3
    assert near_duplicates(documents(spark, texts).where("doc_id < 0")).count() == 0
