"""Packing documents into training sequences of fixed length, best fit first.

A sequence never holds two pieces of one source or of one duplicate cluster.
Documents longer than a sequence are cut: full pieces fill sequences of their
own and the rest is packed like any short document.  Packing runs in groups of
a few thousand documents dealt by a hash, so each group has the corpus's mix
of sources and no group grows with the corpus.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents per packing group.
GROUP_SIZE = 4096


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """Bin of each item, items placed from the largest to the smallest.

    Open bins are ordered by what is left in them.  The search starts at the
    smallest remainder that the item fits and goes on to the next until it
    finds a bin whose bitmaps have neither the item's source nor its cluster,
    which is then the tightest compatible one.  A missing source or cluster
    conflicts with nothing.
    """
    bit: dict = {}
    masks = [(0 if s is None else 1 << bit.setdefault((0, s), len(bit)))
             | (0 if c is None else 1 << bit.setdefault((1, c), len(bit))) for s, c in zip(sources, clusters)]
    bins = [0] * len(sizes)
    open_bins: list[tuple[int, int]] = []
    held: list[int] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect.bisect_left(open_bins, (sizes[i], -1))
        while at < len(open_bins) and held[open_bins[at][1]] & masks[i]:
            at += 1
        if at < len(open_bins):
            left, own = open_bins.pop(at)
            held[own] |= masks[i]
        else:
            left, own = capacity, len(held)
            held.append(masks[i])
        bins[i] = own
        if left > sizes[i]:
            bisect.insort(open_bins, (left - sizes[i], own))
    return bins


def text_cluster(text) -> F.Column:
    """Key shared by texts that differ only in case, punctuation and white space."""
    plain = F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", ""))
    return F.xxhash64(plain, F.length(plain))


def pack(docs: DataFrame, capacity: int = 16384, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", cluster=None, with_text: bool = False, gap: int = 2) -> DataFrame:
    """Sequence and place of every piece of every document.

    ``capacity`` is in code points, with ``gap`` of them between two pieces for a
    separator.  ``cluster`` is a column expression for the duplicate cluster
    (default: ``text_cluster``).  The tightest sequence is sought among those of
    the piece's group of about ``GROUP_SIZE`` documents.  Returns (bin_id, place,
    doc_id, start, size[, text]): the piece of ``size`` code points from
    ``start`` is the place-th of its sequence.  Null and empty texts give no
    piece.  Repeated rows are packed as often as they come, in different
    sequences.
    """
    # Ids travel as text: pandas would turn a column of integers with nulls into floats.
    keys = [F.col(id_col).cast("long").cast("string").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
            (text_cluster(F.col(text_col)) if cluster is None else cluster).cast("string").alias("cluster"),
            F.char_length(text_col).alias("n")]
    rows = docs.select(*keys, *([F.col(text_col).alias("text")] if with_text else [])).where("n > 0")
    groups = math.ceil(docs.count() / GROUP_SIZE) or 1
    text = [F.col("text").substr(F.col("start") + 1, F.col("size")).alias("text")] if with_text else []
    full = (rows.where(F.col("n") >= capacity)
            .withColumn("start", F.explode(F.expr(f"sequence(0, n - {capacity}, {capacity})")))
            .withColumn("size", F.lit(capacity))
            .select(F.concat_ws("-", F.lit("full"), F.coalesce("doc_id", F.lit("null")), "start",
                                F.monotonically_increasing_id()).alias("bin_id"),
                    F.lit(0).alias("place"), "doc_id", "start", "size", *text))
    rest = (rows.withColumn("size", (F.col("n") % capacity).cast("int")).where("size > 0")
            .withColumn("start", F.col("n") - F.col("size"))
            .select("doc_id", "source", "cluster", "start", "size", *text)
            .withColumn("group", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(groups)).cast("int")))
    kept = ["doc_id", "start", "size", *(["text"] if with_text else [])]

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        # The hash decides the group and this order decides ties, so a lost task's rerun packs alike.
        group = group.sort_values(["size", "doc_id", "cluster", "source"], ascending=False, kind="stable")
        missing = lambda c: [None if pd.isna(x) else x for x in group[c]]
        bins = best_fit((group["size"] + gap).tolist(), missing("source"), missing("cluster"), capacity + gap)
        out = group[kept].copy()
        out["bin_id"] = [f"{group['group'].iloc[0]}-{b}" for b in bins]
        out["place"] = out.groupby("bin_id").cumcount().astype(np.int32)
        return out[["bin_id", "place", *kept]]

    schema = "bin_id string, place int, doc_id string, start int, size int" + (", text string" if with_text else "")
    return (full.unionByName(rest.groupBy("group").applyInPandas(packed, schema))
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def sequences(packed: DataFrame, separator: str = "\n\n") -> DataFrame:
    """One row per training sequence: (bin_id, doc_ids, n_chars, text), pieces in
    their places; n_chars leaves out the separators.  ``packed`` is the result of
    ``pack`` with its texts and a gap as long as ``separator``."""
    pieces = F.array_sort(F.collect_list(F.struct("place", "doc_id", "size", "text")))
    return (packed.groupBy("bin_id").agg(pieces.alias("p"))
            .select("bin_id", F.col("p.doc_id").alias("doc_ids"),
                    F.aggregate("p.size", F.lit(0), lambda a, x: a + x).alias("n_chars"),
                    F.array_join("p.text", separator).alias("text")))
