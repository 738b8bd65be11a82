"""Benchmark passages in documents, found through an embedding of edit distance.

The CGK embedding walks over a window's words: at every step it writes down
the current word and a random bit of (step, word) says whether to move on.
Two windows a few edits apart fall back into step, so most of what they write
agrees.  Sampling a few written places gives a key that similar windows share
with good probability; independent repetitions raise it to the wanted recall.
Every candidate is then verified by exact edit distance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandspark.llm.word_bytes import blobs, mixed, words

#: Document windows start at every STRIDE-th word; benchmark items are indexed
#: from each of their words on, so that every window inside a copy is aligned
#: with one of the item's and any intact part of the copy gives it away.
STRIDE = 6
#: Steps of the walks that windows are made for; an item gets the longest that
#: fits STRIDE times.  Short walks meet few edits.
WALKS = (6, 8, 14, 22)
#: Written places that a key samples.
SAMPLED = 4
#: Chance that a repetition finds a copy at the least similarity wanted.  Measured
#: with a fifth of the words replaced, left out or put in, on items of 8 words,
#: which are the hardest: 16 repetitions found 98.2 % of them.
FOUND_BY_ONE = 0.222
#: Bytes of benchmark items searched for in one pass over the documents.
BYTES_PER_PASS = 2_500_000
FOUND = "doc_id long, item_id long, distance int, similarity double, start long, end long"


def repetitions(recall: float) -> int:
    """Independent keys needed for the wanted recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - FOUND_BY_ONE))


def window_keys(hashes: np.ndarray, starts: np.ndarray, walks: tuple[int, ...], repetition: int) -> dict[int, np.ndarray]:
    """For each walk length the key of every window, of the words from ``starts`` on."""
    # What follows the last word is a word of its own, so no walk runs out.
    hashes = np.concatenate([hashes, np.zeros(max(walks), np.uint64)])
    coins = mixed(hashes, 2 * repetition + 1).view(np.uint8).reshape(-1, 8)
    places = {w: set(np.random.default_rng([repetition, w]).choice(w, SAMPLED, replace=False).tolist()) for w in walks}
    keys = {w: np.zeros(len(starts), np.uint64) for w in walks}
    at = starts.copy()
    for step in range(max(walks)):
        chosen = [w for w in walks if step in places[w]]
        if chosen:
            written = hashes[at]
            for w in chosen:
                keys[w] = keys[w] * np.uint64(0x9E3779B97F4A7C15) + written
        if step % 8 == 0:
            eight = np.ascontiguousarray(coins[:, step // 8])
        moves = eight.take(at, mode="clip")
        moves >>= step % 8
        moves &= 1
        at += moves
    return keys


class ItemIndex:
    """Keys of benchmark items: for each repetition and walk length a bitmap that
    turns most windows away, then the sorted keys with their items and words."""

    def __init__(self, items: list[tuple[int, bytes]], min_words: int, recall: float):
        self.items, self.repetitions = [], repetitions(recall)
        by_walk = defaultdict(list)
        for item_id, text in items:
            own = words(text)[0]
            if len(own) >= min_words:
                # A walk moves on at half its steps.
                fits = [w for w in WALKS if w // 2 <= len(own) - STRIDE + 1] or [WALKS[0]]
                by_walk[fits[-1]].append(len(self.items))
                self.items.append((item_id, own))
        self.known = [frozenset(own.tolist()) for _, own in self.items]
        self.walks = tuple(sorted(by_walk))
        self.lookup: dict[tuple[int, int], tuple[np.ndarray, ...]] = {}
        for w, members in by_walk.items():
            texts = [self.items[i][1] for i in members]
            # As behind a text, what follows an item's last word is a word of its own.
            joined = np.concatenate([x for own in texts for x in (own, np.zeros(w, np.uint64))])
            offsets = [np.arange(max(len(own) - w // 2 + 1, min(STRIDE, len(own))), dtype=np.int32) for own in texts]
            owners = np.repeat(np.array(members, np.int32), [len(o) for o in offsets])
            firsts = np.cumsum([0, *(len(own) + w for own in texts[:-1])])
            places = np.concatenate([first + o for first, o in zip(firsts, offsets)])
            offsets = np.concatenate(offsets)
            for r in range(self.repetitions):
                keys = window_keys(joined, places, (w,), r)[w]
                order = np.argsort(keys, kind="stable")
                bitmap = np.zeros(1 << max(20, (8 * len(keys)).bit_length()), bool)
                bitmap[keys & np.uint64(len(bitmap) - 1)] = True
                self.lookup[r, w] = bitmap, keys[order], owners[order], offsets[order]

    def candidates(self, hashes: np.ndarray, limits: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, item, word where it would begin, to STRIDE words) of every window
        that shares a key; ``limits`` are the first words of the texts."""
        starts = np.arange(0, len(hashes), STRIDE)
        out = set()
        for r in range(self.repetitions) if len(hashes) and self.walks else ():
            for w, keys in window_keys(hashes, starts, self.walks, r).items():
                bitmap, known, owners, offsets = self.lookup[r, w]
                at = np.flatnonzero(bitmap[keys & np.uint64(len(bitmap) - 1)])
                low, high = (np.searchsorted(known, keys[at], side) for side in ("left", "right"))
                for a, x, y in zip(starts[at].tolist(), low.tolist(), high.tolist()):
                    if x < y:
                        doc = int(np.searchsorted(limits, a, "right")) - 1
                        out.update((doc, i, (a - offset) // STRIDE * STRIDE)
                                   for i, offset in zip(owners[x:y].tolist(), offsets[x:y].tolist()))
        return out


def best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Smallest edit distance between ``item`` and any stretch of ``text``, and
    where the first such stretch ends.  One bit for each word of the item."""
    where: dict[int, int] = defaultdict(int)
    for i, w in enumerate(item):
        where[w] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for j, w in enumerate(text):
        same = where.get(w, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 & full, falls << 1 & full
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        best = min(best, (distance, j + 1))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.98,
                 min_words: int = 8, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that documents contain, alike by ``similarity`` or more.

    Similarity is 1 - (edits / words of the item), edits counted in words,
    without regard to case and punctuation.  Returns one row for each document
    row and item found in it: (doc_id, item_id, distance, similarity, start,
    end), the best stretch of the text in code points.  ``recall`` is the share
    found of those alike by 0.8; with more edits fewer are found.  Items of
    fewer than ``min_words`` words are ordinary language and take no part, as do
    null texts; repeated items are each reported.  The benchmark is searched for
    in passes of about BYTES_PER_PASS, so the memory needed doesn't grow with it.
    """
    usable = benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("i"), F.col(item_text_col).cast("binary").alias("t"))
    passes = math.ceil((usable.agg(F.sum(F.length("t"))).first()[0] or 0) / BYTES_PER_PASS) or 1
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = None
    for part in range(passes):
        # The hash deals out the items evenly: about BYTES_PER_PASS are collected at a time.
        rows = usable.where(F.pmod(F.xxhash64("t", "i"), F.lit(passes)) == part).collect()
        index = ItemIndex([(r["i"], bytes(r["t"])) for r in rows], min_words, recall)
        hits = texts.mapInArrow(_searcher(index, similarity), FOUND)
        found = hits if found is None else found.unionByName(hits)
    return found


def _searcher(index: ItemIndex, similarity: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for first, blob, bounds in blobs(batch.column("text").to_pylist()):
                hashes, starts, ends = words(blob)
                limits = np.searchsorted(starts, bounds)
                best: dict[tuple[int, int], tuple] = {}
                for doc, i, begin in sorted(index.candidates(hashes, limits)):
                    item, known = index.items[i][1], index.known[i]
                    allowed = int((1 - similarity) * len(item) + 1e-9)
                    low = max(begin - allowed - STRIDE, int(limits[doc]))
                    stretch = hashes[low:min(begin + len(item) + allowed + STRIDE, int(limits[doc + 1]))]
                    item, text_words = item.tolist(), stretch.tolist()
                    if len(known.difference(text_words)) > allowed:
                        continue  # more of its words are missing than edits allowed
                    distance, end = best_match(item, text_words)
                    if distance <= allowed:
                        # Backwards from the end, the best match ends where the stretch begins.
                        size = best_match(item[::-1], text_words[:end][::-1])[1]
                        seen = (distance, low + end - size, low + end)
                        best[doc, i] = min(best.get((doc, i), seen), seen)
                for (doc, i), (distance, a, b) in best.items():
                    text = blob[bounds[doc]:bounds[doc + 1] - 1]
                    place = [len(text[:x - bounds[doc]].decode("utf-8", "replace")) for x in (starts[a], ends[b - 1])]
                    rows.append((ids[first + doc], index.items[i][0], distance, 1 - distance / len(index.items[i][1]), *place))
            columns = list(zip(*rows)) or [()] * 6
            types = (pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "item_id", "distance", "similarity", "start", "end"])
    return search


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that contain a benchmark item; documents with a null id stay."""
    found = contaminated(docs, benchmark, id_col=id_col, **options).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti")
