"""Exact top-k search against a full scan."""

import math
import random

from pyspark.sql import functions as F

from demandspark.llm.vector_search import top_k


def full_scan(rows, k):
    ok = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            ok.setdefault(i, [math.floor(64 * x) for x in v])
    clip = lambda s: max(-2**63, min(2**63 - 1, s))
    return {(q, rank, i, s) for q in ok if q % 20 == 0 for rank, (s, i) in enumerate(sorted(
        ((clip(sum(a * b for a, b in zip(ok[q], v))), i) for i, v in ok.items() if i != q and len(v) == len(ok[q])),
        key=lambda x: (-x[0], x[1]))[:k], 1)}


def test_top_k_matches_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr("demandspark.llm.vector_search.SHARD_SIZE", 300)
    rng = random.Random(1)
    same = [0.25, -0.5, 1.0, 0.125]
    rows = [(i, same if i % 3 == 0 else [rng.gauss(0, 1) for _ in range(4)]) for i in range(1500)]
    rows += [(2000, None), (2020, [None, 1.0, 1.0, 1.0]), (2040, [float("nan")] * 4), (2060, [float("inf"), 0.0, 0.0, 0.0]),
             (None, same), (2080, [1.0, 2.0]), (2081, [3.0, 1.0]), (20, rows[20][1])]
    df = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, rank int, shard int")
    got = [tuple(r) for r in top_k(df, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == full_scan(rows, 20)
    assert top_k(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_scores_beyond_double_precision(spark):
    rows = [(0, [3e15, 1.0]), (1, [3.0, 5.0]), (2, [3.0, 6.0]), (3, [1e17, -1e17]), (20, [1e17, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in top_k(df, F.col("vec_id") % 20 == 0, k=3).collect()} == full_scan(rows, 3)
