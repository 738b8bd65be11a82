"""Exact top-k search by inner product over KD-trees, one per shard.

Every vector is indexed in the shard its id hashes to.  A query first searches
one shard; the k-th score it finds there goes along to all the others as the
score to beat, so they return only what can still enter the result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from demandspark.llm.components import durable

#: Vectors that a shard aims for, and vectors of a leaf.
SHARD_SIZE, LEAF_SIZE = 8192, 256
#: Below this, sums of products are exact in double precision.
EXACT = 2.0**53
LONG_MAX = 2**63 - 1

HITS = "query_id long, vec_id long, score long"


def scores(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact inner products of integer-valued rows; those outside a long's range become its ends."""
    largest = np.abs(points).max(initial=0) * np.abs(queries).max(initial=0) * max(1, points.shape[1])
    if largest < EXACT:
        return (points @ queries.T).astype(np.int64)
    whole = lambda x: np.array([[int(v) for v in row] for row in x], object).reshape(x.shape)
    exact = whole(points).dot(whole(queries).T)
    return np.clip(exact, -LONG_MAX - 1, LONG_MAX).astype(np.int64)


class KDTree:
    """Points split at the median of their widest dimension, down to small
    leaves; each node has the tight bounding box of its points and their
    smallest id.  Equal points are dealt to both sides, so copies never pile up."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.arange(len(ids))
        self.children: list[tuple[int, int] | None] = []
        spans, lows, highs, first = [], [], [], []
        todo = [(0, len(ids), None)]
        while todo:
            start, end, parent = todo.pop()
            own = order[start:end]
            here = points[own]
            at = len(spans)
            spans.append((start, end))
            lows.append(here.min(axis=0))
            highs.append(here.max(axis=0))
            first.append(ids[own].min())
            self.children.append(None)
            if parent is not None:
                pair = self.children[parent] or ()
                self.children[parent] = (*pair, at)
            if end - start > LEAF_SIZE and points.shape[1]:
                middle = (end - start) // 2
                widest = int(np.argmax(highs[at] - lows[at]))
                order[start:end] = own[np.argpartition(here[:, widest], middle)]
                todo += [(start, start + middle, at), (start + middle, end, at)]
        self.ids, self.points, self.spans = ids[order], points[order], spans
        self.lows, self.highs, self.first = np.array(lows), np.array(highs), np.array(first)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that any point in each node's box could have."""
        most = np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T
        return most if np.abs(most).max(initial=0) < EXACT else most * (1 + 1e-9 * np.sign(most)) + 1

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: int) -> list[tuple[int, int]]:
        """Best-first: the k best (score, id), ties to smaller ids, of those that
        score ``floor`` or more, without the query's own id."""
        best_scores, best_ids = np.empty(0, np.int64), np.empty(0, np.int64)
        front = [(-bounds[0], 0)]
        while front and -front[0][0] >= floor:
            bound, at = heapq.heappop(front)
            if len(best_ids) == k and (-bound, -self.first[at]) < (best_scores[-1], -best_ids[-1]):
                continue  # a tie that only larger ids could make
            if self.children[at]:
                for child in self.children[at]:
                    heapq.heappush(front, (-bounds[child], child))
                continue
            start, end = self.spans[at]
            found = scores(self.points[start:end], query[None, :])[:, 0]
            good = (found >= floor) & (self.ids[start:end] != query_id)
            if good.any():
                best_scores = np.concatenate([best_scores, found[good]])
                best_ids = np.concatenate([best_ids, self.ids[start:end][good]])
                order = np.lexsort((best_ids, -best_scores))[:k]
                best_scores, best_ids = best_scores[order], best_ids[order]
                if len(best_ids) == k:
                    floor = max(floor, int(best_scores[-1]))
        return list(zip(best_scores.tolist(), best_ids.tolist()))


def _search_shards(rows: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Rows come shard by shard, the indexed vectors before the queries; only
    one shard's vectors and one batch of queries are held at a time."""
    shard, parts, tree = None, [], None
    for batch in rows:
        for (own, is_query), group in batch.groupby(["shard", "is_query"], sort=True):
            if own != shard:
                shard, parts, tree = own, [], None
            if not is_query:
                parts.append(group[["vec_id", "vector"]])
                continue
            if tree is None and parts:
                whole = pd.concat(parts).drop_duplicates("vec_id")
                tree = KDTree(whole["vec_id"].to_numpy(np.int64), np.stack(whole["vector"].tolist()))
                parts = []
            if tree is None:
                continue
            queries = np.stack(group["vector"].tolist())
            bounds = tree.bounds(queries)
            hits = [(query_id, vec_id, score)
                    for i, (query_id, floor) in enumerate(zip(group["vec_id"], group["floor"]))
                    for score, vec_id in tree.search(query_id, queries[i], bounds[i], k, int(floor))]
            yield pd.DataFrame(hits, columns=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query, k: int = 20, scale: float = 64.0,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for each query vector.

    Components become floor(``scale`` * x) and scores are exact integers.
    ``is_query`` is a condition on ``vectors`` that picks the queries; every
    other row is a candidate for each.  Returns (query_id, rank, vec_id,
    score), ties to smaller ids, fewer than k rows if there are fewer
    candidates.  Vectors that are null, or hold a null or non-finite
    component, and null ids take no part; an id that comes again counts once;
    vectors of different lengths are never compared.  Scores beyond a long's
    range become its ends.
    """
    usable = (F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()
              & ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    whole = durable(vectors.where(usable).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
        .withColumn("size", F.size("vector")))
    shards = math.ceil(whole.count() / SHARD_SIZE) or 1
    key = lambda shard: F.concat_ws(":", "size", shard)
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    floor = F.lit(-LONG_MAX - 1)
    indexed = whole.select("vec_id", "vector", key(home).alias("shard"), F.lit(False).alias("is_query"), floor.alias("floor"))
    # One query for each id; the smallest vector where an id comes with several.
    queries = whole.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))

    def search(asked: DataFrame) -> DataFrame:
        return (indexed.unionByName(asked.select("vec_id", "vector", "shard", F.lit(True).alias("is_query"), "floor"))
                .repartition(max(shards, 1), "shard").sortWithinPartitions("shard", "is_query", "vec_id", "vector")
                .mapInPandas(lambda rows: _search_shards(rows, k), HITS))

    at_home = durable(search(queries.withColumn("shard", key(home)).withColumn("floor", floor)))
    reached = (at_home.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
               .select(F.col("query_id").alias("vec_id"), F.when(F.col("n") >= k, F.col("kth")).alias("kth")))
    others = (queries.join(reached, "vec_id", "left").withColumn("floor", F.coalesce("kth", floor))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .where(F.col("other") != home).withColumn("shard", key(F.col("other"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (at_home.unionByName(search(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
