"""SimHash fingerprints, the trie join and its groups against direct computation."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tagflow.llm import simhash
from tagflow.llm.components import connected_components, smallest_reachable


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def near_numbers(n, seed):
    rng = random.Random(seed)
    out = {0}
    while len(out) < n:
        base = rng.choice(sorted(out)) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 3)):
            base ^= 1 << rng.randrange(64)
        out.add(base)
    return sorted(out)


def test_fingerprint_by_hand():
    text = "A b\tC d b"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d b")]
    want = sum(1 << j for j in range(64) if 2 * sum(h >> j & 1 for h in hashes) > 3)
    assert simhash.text_fingerprint(text) % (1 << 64) == want
    assert simhash.text_fingerprint("A b") % (1 << 64) == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(" \n") == 0


def test_trie_join_finds_all_pairs():
    values = near_numbers(400, 1)
    value = np.array(values * 2, dtype="<u8")
    group = np.repeat([0, 1], len(values))
    a, b = simhash.trie_self_join(group, value, 2)
    got = {(min(i, j), max(i, j)) for i, j in zip(a.tolist(), b.tolist())}
    n = len(values)
    one = {(i, j) for i in range(n) for j in range(i + 1, n)
           if (values[i] ^ values[j]).bit_count() <= 2}
    assert got == one | {(i + n, j + n) for i, j in one} and len(a) == len(got)


def test_links_connect_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 16)
    values = [v - (1 << 64) if v >> 63 else v for v in near_numbers(600, 2)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [tuple(r) for r in simhash.fingerprint_links(prints).collect()]
    pairs = [(a, b) for i, a in enumerate(values) for b in values[i + 1:]
             if ((a ^ b) % (1 << 64)).bit_count() <= 2]
    assert {frozenset(x) for x in links}
    assert components(values, links) == components(values, pairs)


def test_near_duplicates(spark):
    rows = [(9, "one two three four five"), (3, "ONE two  three four five"), (5, None), (7, " "),
            (8, "other words stand here"), (8, "other words stand here"), (6, "y " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [
        (3, 3), (5, 5), (6, 6), (7, 5), (8, 8), (8, 8), (9, 3)]
    left = simhash.drop_near_duplicates(docs.withColumn("node", docs["text"]))
    assert left.columns == ["doc_id", "text", "node"]
    assert sorted(r.doc_id for r in left.collect()) == [3, 5, 6, 8, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(3)
    ids = rng.sample(range(10_000), 3000)
    links = ([(ids[i], ids[i + 1]) for i in range(300)] + [(ids[400], ids[i]) for i in range(500, 900)]
             + [(ids[1000 + i], ids[1000 + (i + 1) % 50]) for i in range(50)] + [(1, 1)]
             + [(ids[rng.randrange(1500, 3000)], ids[rng.randrange(1500, 3000)]) for _ in range(900)])
    nodes = sorted({n for link in links for n in link})
    want = {n: c for n, c in components(nodes, links).items() if n != c}
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == want
    at = {n: i for i, n in enumerate(nodes)}
    near = smallest_reachable(len(nodes), *np.array([(at[a], at[b]) for a, b in links]).T)
    assert {nodes[i]: nodes[j] for i, j in enumerate(near) if i != j} == want
