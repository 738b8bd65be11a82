"""SimHash near-duplicates against a brute-force version."""

import random

import numpy as np
import xxhash

from demandspark.llm.components import connected_components
from demandspark.llm.simhash import (best_split, fingerprint_text, linked_roots, near_duplicates, route,
                                     routing_tree, simhash)


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fps, max_bits):
    label = [None] * len(fps)
    for i in range(len(fps)):
        if label[i] is None:
            front = [i]
            while front:
                x = fps[front.pop()]
                found = [j for j, y in enumerate(fps) if label[j] is None and (x ^ y).bit_count() <= max_bits]
                for j in found:
                    label[j] = i
                front += found
    return label


def near_points(rng, centres, each, flips):
    out = set()
    for _ in range(centres):
        x = rng.getrandbits(64)
        for _ in range(each):
            y = x
            for _ in range(rng.randint(0, flips)):
                y ^= 1 << rng.randrange(64)
            out.add(y)
    return np.array(sorted(out), np.uint64)


def test_simhash_of_odd_texts(monkeypatch):
    texts = [None, "", " \t\n", "One", "one TWO", "a b c", "É é Straße\x0bx\x1cy z w", "x y z " * 50]
    assert [simhash(t and t.encode()) & (1 << 64) - 1 for t in texts] == [plain_simhash(t) for t in texts]
    monkeypatch.setattr("demandspark.llm.simhash.PIECE", 7)  # words and runs that cross pieces
    assert [simhash(t and t.encode()) & (1 << 64) - 1 for t in texts] == [plain_simhash(t) for t in texts]


def test_tree_finds_every_linked_pair():
    rng = random.Random(5)
    points = near_points(rng, 60, 12, 4)
    assert [int(x) for x in linked_roots(points, 2)] == plain_components([int(x) for x in points], 2)
    nodes = routing_tree(points, 9, 2)
    assert sum(len(n) == 1 for n in nodes) > 3
    shards = [set(own.tolist()) for _, own in route(points, nodes, 2)]
    for i in range(len(points)):
        for j in np.flatnonzero(np.bitwise_count(points ^ points[i]) <= 2):
            assert any(i in s and int(j) in s for s in shards)


def test_dense_ball_is_walked_without_splitting():
    base = np.uint64(12345678901234567)
    points = np.unique(np.array([base ^ np.uint64(1 << i | 1 << j) for i in range(64) for j in range(i)], np.uint64))
    assert best_split(points, 2)[2] > 0.5
    assert set(linked_roots(points, 2)) == {0}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("demandspark.llm.simhash.SHARD_SIZE", 16)
    rng = random.Random(3)
    base = [" ".join(rng.choice("alpha beta gamma delta omega sigma pi rho".split()) + str(rng.randint(0, 40))
                     for _ in range(120)) for _ in range(25)]
    texts = [None, "", "  "]
    for b in base:
        words = b.split()
        texts.append(b)
        texts.append(b.upper())
        for _ in range(3):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(3, texts[3], "x", 3), (None, "lone text here", "y", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, component long").repartition(5)
    got = near_duplicates(docs).select("doc_id", fingerprint_text("fp").alias("fp"), "component_id").collect()
    prints = [plain_simhash(t) for t in texts]
    want = {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, plain_components(prints, 2)))}
    assert len(got) == len(rows)
    assert {r[0]: (r[1], r[2]) for r in got if r[0] is not None} == want
    assert len(set(c for _, c in want.values())) < len(texts) - 30  # the case has groups


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_stars_and_nulls(spark):
    rows = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201)]
    got = dict(connected_components(spark.createDataFrame(rows, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
