"""The word-pair model against plain counting."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandspark.llm import language_model as lm

PRIOR = 8.0


def plain_scores(docs):
    texts = [(i, learn, [*("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").encode().split()), None]) for i, learn, t in docs]
    words = Counter(w for _, learn, t in texts if learn for w in t)
    pairs = Counter(p for _, learn, t in texts if learn for p in zip(["start", *t], t))
    first = Counter(p for _, learn, t in texts if learn for p in ["start", *t[:-1]])
    total, different = sum(words.values()), len(words)
    share = lambda w: (words[w] + 1) / (total + different + 1)
    return [(i, bool(learn), len(t), sum(words[w] > 0 for w in t), total, sum(math.log10(share(w)) for w in t),
             sum(math.log10((pairs[a, b] + PRIOR * share(b)) / (first[a] + PRIOR)) for a, b in zip(["start", *t], t)))
            for i, learn, t in texts]


def made_up_docs():
    rng = np.random.default_rng(1)
    names = ["the", "The", "cat", "sat.", "on", "é", "日本", *(f"n{i}" for i in range(300))]
    docs = [(i, i % 5 != 2, " ".join(names[int(k)] for k in rng.integers(0, rng.integers(2, len(names)), rng.integers(1, 90)))) for i in range(200)]
    return docs + [(900, True, None), (901, True, ""), (902, None, " \t\x0b"), (903, True, "the cat " * 2000), (904, True, docs[0][2]),
                   (904, True, docs[0][2]), (None, False, "never seen")]


def close(got, want):
    key = lambda r: (r[0] is None, r[0] or 0)
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert tuple(g)[:5] == w[:5]
        assert g.base_score == pytest.approx(w[5], abs=1e-6)
        assert abs(g.score - w[6]) <= w[2] * lm.STEP / 2 + 1e-6


def scored(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, use boolean, text string").withColumn("block", F.lit("x")).repartition(3)
    return lm.score(frame, F.col("use"), PRIOR).collect()


def test_matches_plain_counting(spark):
    close(scored(spark, made_up_docs()), plain_scores(made_up_docs()))


def test_nothing_to_learn_from_and_empty_tables(spark):
    docs = [(1, False, "a b"), (2, None, None)]
    close(scored(spark, docs), plain_scores(docs))
    assert scored(spark, []) == []


def test_shards_answer_every_block(monkeypatch):
    """Many blocks and shards, common words dealt to all of them."""
    import pyarrow as pa

    docs = [d for d in made_up_docs()]
    monkeypatch.setattr(lm, "BLOCK", 2000)
    batch = pa.RecordBatch.from_pylist([{"doc_id": i, "learn": bool(u), "text": (t or "").encode()} for i, u, t in docs])
    rows = [type("Row", (), r) for b in lm._blocks([batch]) for r in b.to_pylist()]
    assert len(rows) > 10
    hot = np.sort(np.unique([lm.START, lm.END, *np.frombuffer(rows[0].words, np.int64)[2:6]]))
    for row in rows:
        pairs = lm.Pairs(row, hot, 7)
        assert (pairs.key[pairs.where] == pairs.words[pairs.before]).all()
        own = {(int(k), int(s)) for k, s in zip(pairs.key, pairs.shard) if k not in hot}
        assert len(own) == len({k for k, _ in own})
        assert sum(p.stop - p.start for _, p, _ in pairs.parts()) == len(pairs.key)


def test_levels_find_successors(monkeypatch):
    monkeypatch.setattr(lm, "PART", 8)
    rng = np.random.default_rng(2)
    for top in (3, 1000, 1 << 61):
        values = np.sort(rng.integers(0, top, 100))
        level = lm.Level(values)
        assert (level.values(np.arange(100)) == values).all()
        values = np.unique(values)
        level = lm.Level(values)
        wanted = np.sort(np.concatenate([values[::3], rng.integers(0, top, 50)]))
        place, equal = level.successors(wanted)
        assert (place == np.searchsorted(values, wanted)).all() and (equal == np.isin(wanted, values)).all()
