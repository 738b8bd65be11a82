"""Near-duplicate documents by SimHash fingerprints joined through vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to one of
them.  By the triangle inequality two fingerprints at most ``max_bits`` apart
have distances to the vantage point at most ``max_bits`` apart, so only the
points just inside the boundary are needed on both sides.  The top of the tree
is fitted on a bounded sample and routes every fingerprint to its shards; the
rest is grown inside each shard.  All pairs within ``max_bits`` meet in a leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandspark.llm.components import connected_components, durable

#: Fingerprints per shard and per leaf that the trees aim for.
SHARD_SIZE, LEAF_SIZE = 4096, 96
#: Sampled fingerprints per shard for fitting the routing tree, and in all.
SAMPLE_PER_SHARD, MAX_SAMPLE = 32, 1 << 20
#: Bytes of text hashed at a time.
PIECE = 1 << 20
SPACES = b" \t\n\r\x0b\x0c"


def _shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of each run of ``size`` words, a piece of the text at a time."""
    kept: list[bytes] = []
    at, any_run = 0, False
    while at < len(text):
        end = at + PIECE
        while end < len(text) and text[end] not in SPACES:
            end += 1
        words = kept + text[at:end].split()
        at = end
        if len(words) >= size:
            any_run = True
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = [0, *(ends[:-size] + 1).tolist()]
            yield np.array([xxhash.xxh64_intdigest(joined[s:e], 42)
                            for s, e in zip(starts, ends[size - 1:].tolist())], np.uint64)
            kept = words[len(words) - size + 1:]
        else:
            kept = words
    if kept and not any_run:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(kept), 42)], np.uint64)


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a UTF-8 text's word shingles; 0 for a text without words."""
    set_bits, n = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes((text or b"").lower(), shingle):
        for i in range(0, len(hashes), 1 << 16):
            part = hashes[i:i + (1 << 16)]
            set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                                      bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp) of every row, the whole text counted."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = pa.array([simhash(t.as_py(), shingle) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), fp], names=["doc_id", "fp"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(hashed, "doc_id long, fp long"))


def _distances(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point)


def best_split(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int, float]:
    """Of a few vantage points and radii, the one that leaves the least to
    compare: vantage point, radius, share of all comparisons that is left."""
    best = (points[0], 64, 1.0)
    for i in np.linspace(0, len(points) - 1, 5).astype(int):
        below = np.cumsum(np.bincount(_distances(points, points[i]), minlength=65)) / len(points)
        outside = 1 - np.concatenate([np.zeros(max_bits), below])[:65]
        cost = below**2 + outside**2
        radius = int(np.argmin(cost))
        if cost[radius] < best[2]:
            best = (points[i], radius, float(cost[radius]))
    return best


def _halves(points: np.ndarray, vantage: np.uint64, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes inside the radius, and outside it or within ``max_bits`` of being so."""
    d = _distances(points, vantage).astype(np.int16)
    return np.flatnonzero(d <= radius), np.flatnonzero(d > radius - max_bits)


def routing_tree(sample: np.ndarray, shards: int, max_bits: int) -> list[tuple]:
    """Tree as a list of nodes: (vantage point, radius, inner node, outer node),
    or (shard,) for a leaf."""
    nodes: list[tuple] = []
    count = 0

    def grow(points: np.ndarray, wanted: int) -> int:
        nonlocal count
        at = len(nodes)
        nodes.append(())
        if wanted > 1 and len(points) >= 16:
            vantage, radius, cost = best_split(points, max_bits)
            if cost < 0.9:
                inner, outer = _halves(points, vantage, radius, max_bits)
                nodes[at] = (vantage, radius, grow(points[inner], math.ceil(wanted * len(inner) / len(points))),
                             grow(points[outer], math.ceil(wanted * len(outer) / len(points))))
                return at
        nodes[at] = (count,)
        count += 1
        return at

    grow(sample, shards)
    return nodes


def route(points: np.ndarray, nodes: list[tuple], max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, indexes of its points); points near a boundary go to both sides."""
    todo = [(0, np.arange(len(points)))]
    while todo:
        at, own = todo.pop()
        if not len(own):
            continue
        if len(nodes[at]) == 1:
            yield nodes[at][0], own
            continue
        vantage, radius, inner, outer = nodes[at]
        a, b = _halves(points[own], vantage, radius, max_bits)
        todo += [(inner, own[a]), (outer, own[b])]


def linked_roots(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct points, the index of its component's first point
    under links of at most ``max_bits`` differing bits."""
    parent = list(range(len(points)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def unite(i: int, j: int) -> None:
        i, j = root(i), root(j)
        parent[max(i, j)] = min(i, j)

    todo = [np.arange(len(points))]
    while todo:
        own = todo.pop()
        here = points[own]
        if len(own) > LEAF_SIZE:
            vantage, radius, cost = best_split(here, max_bits)
            if cost < 0.9:
                todo += [own[part] for part in _halves(here, vantage, radius, max_bits)]
                continue
            # One dense ball that no vantage point divides: walk through it link by link.
            left = np.arange(len(own))
            while len(left):
                front, left = [left[0]], left[1:]
                while front and len(left):
                    i = front.pop()
                    near = _distances(here[left], here[i]) <= max_bits
                    for j in left[near].tolist():
                        unite(int(own[i]), int(own[j]))
                        front.append(j)
                    left = left[~near]
        elif len(own) > 1:
            near = np.bitwise_count(here[:, None] ^ here[None, :]) <= max_bits
            for i, j in zip(*np.nonzero(np.triu(near, 1))):
                unite(int(own[i]), int(own[j]))
    return np.array([root(i) for i in range(len(points))], np.int64)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by SimHash fingerprints at most ``max_bits`` apart.

    ``docs`` may hold any other columns.  Returns one row per input row:
    (doc_id, fp, component_id), where component_id is the smallest id that can
    be reached.  Empty, blank and null texts have fingerprint 0 and are linked
    like any other; repeated rows are returned as often as they come; a row
    with a null id keeps it and never names a component that has other ids.
    """
    prints = durable(fingerprints(docs, shingle, id_col, text_col))
    points = durable(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    count = points.count()
    shards = math.ceil(count / SHARD_SIZE)
    wanted = min(MAX_SAMPLE, max(2048, SAMPLE_PER_SHARD * shards))
    # About ``wanted`` of the distinct fingerprints, chosen by a hash.
    share = min(1.0, wanted / max(1, count))
    sampled = (points.where(F.pmod(F.xxhash64("fp"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
               .select("fp").limit(2 * MAX_SAMPLE).toPandas()["fp"])
    nodes = routing_tree(np.sort(sampled.to_numpy(np.int64)).view(np.uint64), shards, max_bits) if len(sampled) else [(0,)]

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fp"].to_numpy(np.int64)
            for shard, own in route(fp.view(np.uint64), nodes, max_bits):
                yield pd.DataFrame({"shard": shard, "fp": fp[own]})

    def joined(shard: pd.DataFrame) -> pd.DataFrame:
        fp = np.sort(shard["fp"].to_numpy(np.int64))
        first = linked_roots(fp.view(np.uint64), max_bits)
        grouped = np.bincount(first, minlength=len(fp))[first] > 1
        return pd.DataFrame({"fp": fp[grouped], "root": fp[first[grouped]]})

    members = durable(points.select("fp").mapInPandas(routed, "shard int, fp long")
                      .groupBy("shard").applyInPandas(joined, "fp long, root long")
                      # A fingerprint has as many roots as the shards it was routed to.
                      .groupBy("fp").agg(F.array_sort(F.collect_set("root")).alias("roots")))
    between = (members.where(F.size("roots") > 1)
               .select(F.col("roots")[0].alias("a"), F.explode(F.slice("roots", 2, 1 << 30)).alias("b")))
    components = connected_components(between)
    grouped = (members.select("fp", F.col("roots")[0].alias("node")).join(components, "node", "left")
               .select("fp", F.coalesce("component", "node").alias("component")).join(points, "fp"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = grouped.join(smallest, "component").select("fp", "component_id")
    reached = (points.join(known, "fp", "left")
               .select("fp", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(reached, "fp").select("doc_id", "fp", "component_id")


def fingerprint_text(fp) -> F.Column:
    """16 lowercase hexadecimal digits of a fingerprint column."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
