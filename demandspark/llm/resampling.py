"""Draws the documents of a corpus that are most like a target collection.

Importance resampling over hashed n-grams: every n-gram falls into one of a
fixed number of buckets, the two collections are compared bucket by bucket,
and a document weighs what its n-grams gain on average.  Gumbel noise from the
document's id turns the highest scores into a weighted draw without
replacement.

The n-grams of a batch are interned in an open-addressed table, so the work
that depends on an n-gram's bytes is done once for each different one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandspark.llm.components import durable

#: What each byte becomes: small ASCII letters, digits and all of non-ASCII stay, the rest separates words.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Bytes of text whose n-grams share a table.
PIECE = 1 << 20


def _pieces(texts: list[bytes | None], longest: int) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """(text's index for each word, words, whether the word is new) of about PIECE
    bytes.  A text that is cut gives its last ``longest - 1`` words again, as old."""
    owners, words, fresh, size = [], [], [], 0
    for i, text in enumerate(texts):
        at, kept = 0, []
        while text and at < len(text):
            end = at + PIECE - size
            while end < len(text) and LETTERS[text[end]] != 32:  # never cut a word
                end += 1
            found = text[at:end].translate(LETTERS).split()
            size += min(end, len(text)) - at
            at = end
            owners.append(np.full(len(kept) + len(found), i))
            fresh.append(np.arange(len(kept) + len(found)) >= len(kept))
            words += kept + found
            kept = (kept + found)[-(longest - 1):] if longest > 1 else []
            if size >= PIECE:
                yield np.concatenate(owners), words, np.concatenate(fresh)
                owners, words, fresh, size = [], [], [], 0
    if words:
        yield np.concatenate(owners), words, np.concatenate(fresh)


def _same_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether spans a[i] and b[i] of ``data`` hold the same bytes."""
    size = ends[a] - starts[a]
    same = size == ends[b] - starts[b]
    a, b, size = a[same], b[same], size[same]
    if len(a):
        first = np.cumsum(size) - size
        inside = np.arange(size.sum()) - np.repeat(first, size)
        differ = data[np.repeat(starts[a], size) + inside] != data[np.repeat(starts[b], size) + inside]
        same[same] = np.add.reduceat(differ, first, dtype=np.int64) == 0
    return same


def intern_spans(text: bytes, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each span in an open-addressed table, and the span that holds each slot (-1: free).

    Spans share a slot if and only if their bytes are equal: equal ``keys``
    are verified, and a span that meets another one's slot goes on to the next.
    """
    data = np.frombuffer(text, np.uint8)
    mask = (1 << max(4, (2 * len(keys)).bit_length())) - 1
    holder = np.full(mask + 1, -1)
    slots = (keys & np.uint64(mask)).astype(np.int64)
    left = np.arange(len(keys))
    while len(left):
        at = slots[left]
        free = holder[at] < 0
        holder[at[free]] = left[free]  # of several, the last one written holds the slot
        held = holder[at]
        same = keys[held] == keys[left]
        same[same] = _same_bytes(data, starts, ends, left[same], held[same])
        left = left[~same]
        slots[left] = (slots[left] + 1) & mask
    return slots, holder


def _ngrams(texts: list[bytes | None], sizes: range, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece: text's index and slot of each n-gram, then bucket and count of each slot."""
    for owner, words, fresh in _pieces(texts, sizes[-1]):
        text = b" ".join(words)
        word_end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        word_start = np.concatenate([[0], word_end[:-1] + 1])
        first = [np.flatnonzero((owner[:len(owner) - n + 1] == owner[n - 1:]) & fresh[n - 1:]) if n <= len(owner)
                 else np.empty(0, np.int64) for n in sizes]
        starts = np.concatenate([word_start[f] for f in first])
        ends = np.concatenate([word_end[f + n - 1] for f, n in zip(first, sizes)])
        spans = words if sizes == range(1, 2) and fresh.all() else [text[s:e] for s, e in zip(starts.tolist(), ends.tolist())]
        keys = np.fromiter(map(xxhash.xxh64_intdigest, spans), np.uint64, len(spans))
        slots, holder = intern_spans(text, starts, ends, keys)
        used = np.flatnonzero(holder >= 0)
        bucket = np.zeros(len(holder), np.int64)
        bucket[used] = [zlib.crc32(spans[i]) % buckets for i in holder[used].tolist()]
        yield owner[np.concatenate(first)], slots, bucket, np.bincount(slots, minlength=len(holder))


def bucket_counts(texts: DataFrame, sizes: range, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, bucket, count in _ngrams(batch.column(0).to_pylist(), sizes, buckets):
                total += np.bincount(bucket, weights=count, minlength=buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    found = (texts.select(F.col(text_col).cast("binary")).mapInArrow(counted, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # a row for each bucket
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of log(share in the target / share in the source) for each
    bucket, rounded down; one is added to each count."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, sizes: range, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row; the weight is the mean
    gain of its n-grams, rounded down, and 0 without any."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            n, total, words = (np.zeros(len(texts), np.int64) for _ in range(3))
            for owner, slots, bucket, _ in _ngrams(texts, sizes, len(gains)):
                n += np.bincount(owner, minlength=len(texts))
                np.add.at(total, owner, gains[bucket][slots])
            if sizes == range(1, 2):
                words = n
            else:
                for owner, _, fresh in _pieces(texts, 1):
                    words += np.bincount(owner, minlength=len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in (words, n, total // np.maximum(n, 1)))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long"))


def ranked(rows: DataFrame, order: list, of: F.Column, percent: float) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3 … in ``order`` for the first ``percent`` of
    those where ``of`` holds, null for all others.

    Rows are sorted over all tasks; a row's rank is its place in its partition
    and the sizes of the partitions before it, so no task sees all rows.
    """
    placed = durable(rows.withColumn("__of", of).orderBy(F.desc("__of"), *order)
                     .withColumn("__at", F.monotonically_increasing_id()))
    part, place = F.shiftright("__at", 33), F.col("__at").bitwiseAND((1 << 33) - 1)
    sizes = (placed.where("__of").groupBy(part.alias("part")).agg(F.count("*").alias("n"))
             .orderBy("part").collect())  # a row for each partition
    before, total = [], 0
    for row in sizes:
        before.append((row.part, total))
        total += row.n
    offsets = rows.sparkSession.createDataFrame(before, "__part long, __before long")
    rank = F.col("__before") + place + 1
    return (placed.join(F.broadcast(offsets), part == F.col("__part"), "left")
            .select(*rows.columns, F.when(F.col("__of") & (rank <= math.floor(percent * total / 100)), rank).alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: float = 10, min_words: int = 20, sizes: range = range(1, 2),
             buckets: int = 10_000, seed: str = "2024", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weighted draw of ``percent`` of the documents with ``min_words`` or more.

    ``docs`` and ``target`` may hold any other columns.  Returns one row per
    row of ``docs``: (doc_id, n_words, n_features, weight, score, rank), where
    only drawn rows have a rank.  ``sizes`` are the lengths of the n-grams
    counted.  Ties go to the smaller id.  Null and empty texts have no
    n-grams and weight 0; repeated rows are drawn like any other; a null id
    gives the noise of an empty one and comes before other ids in ties.
    """
    gains = bucket_gains(bucket_counts(docs, sizes, buckets, text_col), bucket_counts(target, sizes, buckets, text_col))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = durable(weigh(docs, gains, sizes, id_col, text_col)
                     .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    return ranked(scored, [F.desc("score"), F.asc("doc_id")], F.col("n_words") >= min_words, percent)
