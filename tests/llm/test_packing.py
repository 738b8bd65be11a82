"""Packing: whole texts, no conflicts, tightest bins."""

import random
from collections import defaultdict

from demandspark.llm.packing import best_fit, pack, sequences
from demandspark.llm.queries import packed_documents
from demandspark.llm.simhash import near_duplicates


def plain_best_fit(sizes, sources, clusters, capacity):
    bins, out = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [b for b in range(len(bins)) if bins[b][0] >= sizes[i]
                and (sources[i] is None or sources[i] not in bins[b][1])
                and (clusters[i] is None or clusters[i] not in bins[b][2])]
        best = min(fits, key=lambda b: (bins[b][0], b), default=None)
        if best is None:
            best = len(bins)
            bins.append([capacity, set(), set()])
        bins[best][0] -= sizes[i]
        bins[best][1].add(sources[i])
        bins[best][2].add(clusters[i])
        out[i] = best
    return out


def test_best_fit_matches_a_full_search():
    rng = random.Random(1)
    for n in (0, 1, 300):
        sizes = [rng.randint(1, 100) for _ in range(n)]
        sources = [rng.choice([None, "hot", "hot", *"abcdefgh"]) for _ in range(n)]
        clusters = [rng.choice([None, *range(60)]) for _ in range(n)]
        assert best_fit(sizes, sources, clusters, 100) == plain_best_fit(sizes, sources, clusters, 100)


def test_every_character_is_packed_once(spark, monkeypatch):
    monkeypatch.setattr("demandspark.llm.packing.GROUP_SIZE", 40)
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice("abé😀 ") for _ in range(rng.choice([1, 9, 50, 100, 230]))), rng.choice(["s", "s", "t", "u", None]), "x")
            for i in range(200)]
    rows += [(500, None, "s", "x"), (501, "", "s", "x"), (502, "a" * 5000, "t", "x"), (None, "lost id", "s", "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, bin_id string")
    pieces = pack(docs, 100, with_text=True).collect()
    got, bins = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.text) == p["size"]
        got[p.doc_id].append((p.start, p.text))
        bins[p.bin_id].append(p)
    texts = {i: t for i, t, *_ in rows}
    for i, t in texts.items():
        copies = sum(r[0] == i for r in rows)
        assert "".join(x for _, x in sorted(set(got[i]))) == (t or "") and len(got[i]) == copies * len(set(got[i]))
    source = {i: s for i, _, s, _ in rows}
    for own in bins.values():
        assert sum(p["size"] for p in own) <= 100 and sorted(p.place for p in own) == list(range(len(own)))
        named = [source[p.doc_id] for p in own if source[p.doc_id]]
        assert len(named) == len(set(named))
    whole = sequences(pack(docs, 100, with_text=True), "|").collect()
    assert sum(r.n_chars for r in whole) == sum(len(t or "") for _, t, *_ in rows)
    assert pack(docs.limit(0)).count() == 0
    short = spark.createDataFrame([(i, f"{i}" * 10, f"s{i}") for i in range(10)], "doc_id long, text string, source string")
    joined = sequences(pack(short, 100, with_text=True)).collect()
    assert max(len(r.text) for r in joined) <= 100 and sum(r.n_chars for r in joined) == 100


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(4)
    words = [f"word{rng.randrange(900)}" for _ in range(400)]
    texts = [" ".join([*words[:i * 9], "changed", *words[i * 9 + 1:]]) for i in range(12)]
    docs = spark.createDataFrame([(i, t, f"source{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert len(set(groups.values())) < len(texts)
    bins = defaultdict(list)
    for piece in packed_documents(spark, str(tmp_path)).collect():
        bins[piece.bin_id].append(groups[piece.doc_id])
    assert all(len(own) == len(set(own)) for own in bins.values())
