"""Fingerprints, links and components against plain Python."""

import random

import numpy as np
import xxhash

from fleetlens.llm import near_duplicates as nd
from fleetlens.llm.components import connected_components


def plain_simhash(text, k):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32})
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, bits):
    """Smallest reachable key by comparing every pair."""
    root = {k: k for k in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if root[b] < root[a] and (codes[a] ^ codes[b]).bit_count() <= bits:
                    root[a], changed = root[b], True
    return root


def test_components_equal_comparing_every_pair(documents):
    rng = random.Random(5)
    vocabulary = ["Ärger", "alpha", "BETA", "gamma", "delta", "eps ilon", "zeta", "eta", "theta", "日本"]
    base = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "One", "two words", *base, *base[:2]]
    for b in base:
        for _ in range(6):
            w = b.split(" ")
            w[rng.randrange(len(w))] = rng.choice(vocabulary)
            texts.append("\n".join(w))
    texts.append(" ".join(rng.choices(vocabulary, k=70_000)))
    got = {r.doc_id: r for r in nd.near_duplicates(documents(texts)).collect()}
    codes = {i: plain_simhash(t, 4) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{c:016x}" for i, c in codes.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_components(codes, 4)


def test_index_finds_every_link_in_crowded_and_split_buckets(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = set()
    for c in centres:
        for _ in range(25):
            flips = rng.choice(64, rng.integers(0, 5), replace=False)
            codes.add(int(c) ^ sum(1 << int(f) for f in flips))
    codes = dict(enumerate(sorted(codes)))
    rows = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes.items()]
    nodes = spark.createDataFrame(rows, "node long, fingerprint long")
    want = plain_components(codes, 4)
    for chunk in (2048, 7):
        found = {r.node: r.component for r in connected_components(nd.links(nodes, 4, chunk)).collect()}
        assert {i: found.get(i, i) for i in codes} == want


def test_one_row_of_each_component_stays(documents, spark):
    docs = documents(["a b c d e f", "x y z u v w q", "A b\nc d e f", None, ""])
    docs = docs.unionByName(docs.limit(1)).withColumn("fingerprint", docs.text)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
