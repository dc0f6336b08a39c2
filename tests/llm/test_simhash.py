import random

import numpy as np

from ridezones.llm import components, simhash
from tests.llm import brute


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(120)]
    texts = [None, "", " \t", "one", "One", "É a B c d", "é a b c d"]
    for i in range(12):
        near = list(base)
        for _ in range(i // 3):
            near[rng.randrange(120)] = "edit"
        texts.append(" ".join(near))
    texts += [" ".join(rng.choice(words) for _ in range(50)) for _ in range(10)]
    rows = [(i + 10, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string").repartition(4)
    prints = [brute.simhash(t, 4) for t in texts]
    first = brute.groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    want = {i + 10: (f"{p:016x}", first[i] + 10) for i, p in enumerate(prints)}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == want
    kept = simhash.keep_one(docs.unionByName(docs)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted({c for _, c in want.values()})


def test_trie_finds_every_link(monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", 64)
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    near = [keys]
    for _ in range(6):
        flip = np.uint64(1) << rng.integers(0, 50, 60, dtype=np.uint64)
        near.append(near[-1] ^ flip ^ (np.uint64(1) << rng.integers(0, 50, 60, dtype=np.uint64)))
    keys = np.unique(np.concatenate(near))
    label = simhash.trie_groups(keys, 12, 4)
    as_int = [int(k) for k in keys]
    want = brute.groups(as_int, lambda a, b: a >> 52 == b >> 52 and (a ^ b).bit_count() <= 4)
    assert label.tolist() == want


def test_links_cover_all_blocks(spark):
    rng = random.Random(2)
    keys = {0}
    for _ in range(80):
        k = rng.getrandbits(64)
        keys |= {k, k ^ sum(1 << b for b in rng.sample(range(64), 4)), k ^ sum(1 << b for b in rng.sample(range(64), 5))}
    keys = sorted(keys)
    signed = [k - (1 << 64) if k >> 63 else k for k in keys]
    found = simhash.links(spark.createDataFrame([(k,) for k in signed], "fp long")).collect()
    at = {k: i for i, k in enumerate(signed)}
    edges = {(at[r["a"]], at[r["b"]]) for r in found}
    got = brute.groups(range(len(keys)), lambda i, j: (i, j) in edges or (j, i) in edges)
    assert got == brute.groups(keys, lambda a, b: (a ^ b).bit_count() <= 4)


def test_long_chains_become_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    got = {r["node"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
