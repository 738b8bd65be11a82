"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers encode the same bytes.  Their tokens are intervals; sorted by
start, a new group begins wherever a token starts at or after the furthest end
so far, so groups are the smallest stretches that both tokenizers cover with
whole tokens.  Counted over a corpus, linked tokens give the most usual
counterpart of each token, as needed to carry embeddings or probabilities from
one vocabulary to the other.

No token of either vocabulary reaches over a single space between two other
characters, so texts are cut there and each different stretch is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandspark.llm.components import durable
from demandspark.llm.packed_arrays import pack, unpack

CUT = re.compile(r"(?<=\S) (?=\S)")
#: Characters of text aligned at a time, and different stretches and their characters kept for later texts.
PIECE, KEPT, KEPT_CHARS = 1 << 20, 1 << 19, 1 << 25
#: New stretches aligned at a time.
AT_ONCE = 1 << 16
#: Pairs that hold at least this share of all links are known to every task; there can be no more than 1 / SHARE.
SHARE = 1 / (1 << 19)
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]


@dataclass(frozen=True)
class Tokenizer:
    """``encode`` gives the ids of a space and each text; ``pieces`` the bytes of each id."""
    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]


def byte_level(path: str) -> Tokenizer:
    """A byte-level BPE vocabulary in the format of the ``tokenizers`` library."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer as Encoder

    encoder = Encoder.from_file(path)
    encoder.encode_special_tokens = True
    # Printable characters stand for their own byte, characters from 256 on for the other bytes in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = [bytes(byte[c] for c in encoder.id_to_token(i)) for i in range(encoder.get_vocab_size())]
    return Tokenizer(lambda texts: [e.ids for e in encoder.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)], pieces)


def sentence_piece(path: str) -> Tokenizer:
    """A SentencePiece model with byte fallback that puts a space before each text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.get_piece_size())]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), pieces)


def overlapping(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of intervals that overlap; each side is sorted and free of overlaps."""
    low, high = np.searchsorted(end_b, start_a, "right"), np.searchsorted(start_b, end_a, "left")
    n = high - low
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)


def groups_of(start: np.ndarray, end: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the intervals by start, and the group of each in that order."""
    order = np.lexsort((side, start))
    reached = np.maximum.accumulate(end[order])
    return order, np.concatenate([[0], np.cumsum(start[order][1:] >= reached[:-1])])


class Stretches:
    """Aligned stretches of text: tokens, groups and links of each different one.

    ``sums`` has a row for each, which a text adds up: tokens of A, tokens of
    B, groups, links, and 1 if a tokenizer doesn't give back its bytes.
    ``pairs`` holds the links of all, those of stretch i from ``first[i]`` on.
    A pair is A's id * 2**32 + B's id.
    """

    def __init__(self, a: Tokenizer, b: Tokenizer, by_end: bool):
        self.sides, self.by_end = (a, b), by_end
        self.widths = [np.fromiter(map(len, t.pieces), np.int64, len(t.pieces)) for t in self.sides]
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        self.sums, self.first, self.pairs, self.chars = np.empty((0, 5), np.int64), np.zeros(1, np.int64), np.empty(0, np.int64), 0

    def full(self) -> bool:
        return len(self.index) > KEPT or self.chars > KEPT_CHARS

    def places(self, texts: list[str]) -> np.ndarray:
        """Index of each stretch; new ones are aligned."""
        known = len(self.index)
        found = np.array([self.index.setdefault(t, len(self.index)) for t in texts], np.int64)
        new = list(islice(reversed(self.index), len(self.index) - known))[::-1]
        for i in range(0, len(new), AT_ONCE):
            self._add(new[i:i + AT_ONCE])
        return found

    def _tokens(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """For each side (id, start, end, stretch) of all tokens, and whether both give back a stretch."""
        whole = [b" " + t.encode() for t in texts]
        base = np.cumsum([0, *map(len, whole)])
        found = [tokenizer.encode(texts) for tokenizer in self.sides]
        given_back = lambda t, ids, w: b"".join([t.pieces[i] for i in ids]) == w
        exact = np.ones(len(texts), bool)
        for tokenizer, ids in zip(self.sides, found):
            # All at once first, as nearly every text is given back.
            if not given_back(tokenizer, chain.from_iterable(ids), b"".join(whole)):
                exact &= [given_back(tokenizer, i, w) for i, w in zip(ids, whole)]
        out = []
        for ids, width in zip(found, self.widths):
            ids = [f if ok else [] for f, ok in zip(ids, exact)]
            count = np.fromiter(map(len, ids), np.int64, len(ids))
            flat, owner = np.fromiter(chain.from_iterable(ids), np.int64, count.sum()), np.repeat(np.arange(len(ids)), count)
            size = width[flat]
            before = np.cumsum(size) - size
            start = base[owner] + before - before[np.repeat(np.cumsum(count) - count, count)]
            out.append(np.stack([flat, start, start + size, owner]))
        return out, exact

    def _add(self, texts: list[str]) -> None:
        (a, b), exact = self._tokens(texts)
        total = lambda owner: np.bincount(owner, minlength=len(texts))
        i, j = overlapping(a[1], a[2], b[1], b[2])
        if self.by_end:
            together = a[2][i] == b[2][j]
            i, j = i[together], j[together]
        links = total(a[3][i])
        written, groups = written_groups(a, b, len(texts))
        self.groups += written
        self.chars += sum(map(len, texts))
        self.sums = np.concatenate([self.sums, np.column_stack([total(a[3]), total(b[3]), groups, links, ~exact])])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(links)])
        self.pairs = np.concatenate([self.pairs, a[0][i] << 32 | b[0][j]])

    def links(self, at: np.ndarray) -> np.ndarray:
        """Pairs of several stretches, one after another."""
        n = self.sums[at, 3]
        return self.pairs[np.arange(n.sum()) + np.repeat(self.first[at] - (np.cumsum(n) - n), n)]


def written_groups(a: np.ndarray, b: np.ndarray, n: int) -> tuple[list[str], np.ndarray]:
    """Groups of each of ``n`` stretches as text (``a1,a2|b1;a3|b2``), and how many it has."""
    ids, start, end, owner = np.concatenate([a, b], axis=1)
    side = np.repeat([0, 1], [a.shape[1], b.shape[1]])
    written, groups = [""] * n, np.zeros(n, np.int64)
    if len(ids):
        order, group = groups_of(start, end, side)
        groups = np.bincount(owner[order][np.flatnonzero(np.diff(group, prepend=-1))], minlength=n)
        by_side = np.lexsort((side[order], group))  # in each group A's tokens, then B's
        order, group = order[by_side], group[by_side]
        mark = np.where(np.diff(owner[order]), "\n", np.where(np.diff(group), ";", np.where(np.diff(side[order]), "|", ",")))
        parts = "".join(chain.from_iterable(zip(map(str, ids[order].tolist()), [*mark.tolist(), ""]))).split("\n")
        for at, part in zip(np.unique(owner).tolist(), parts):
            written[at] = part
    return written, groups


def _aligned(texts: list[str], known: Stretches) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, stretches of all, start of each text's) for about PIECE characters of whole texts."""
    first, stretches, starts, size = 0, [], [], 0
    for i, text in enumerate(texts):
        starts.append(len(stretches))
        stretches += CUT.split(text) if text else []
        size += len(text)
        if size >= PIECE or i == len(texts) - 1:
            yield first, known.places(stretches), np.array([*starts, len(stretches)])
            first, stretches, starts, size = i + 1, [], [], 0


def _sums(known: Stretches, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of each text's stretches; all 0 if a tokenizer doesn't give back the text."""
    before = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(known.sums[at], axis=0)])
    sums = before[starts[1:]] - before[starts[:-1]]
    sums[sums[:, 4] > 0] = 0
    return sums


def _texts(column: pa.Array) -> list[str]:
    return [(t or b"").decode(errors="replace") for t in column.to_pylist()]


def link_counts(links: DataFrame) -> DataFrame:
    """(pair, n, best) of all texts' packed ``links``: how often each pair of
    tokens is linked, and whether no other pair with the same B token is more
    frequent."""
    def counted(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            parts, size = [], 0
            for i, data in enumerate(batch["links"]):
                parts.append(unpack(data))
                size += len(parts[-1])
                if size >= 1 << 21 or i == len(batch) - 1:
                    pair, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pd.DataFrame({"pair": pair, "n": n})
                    parts, size = [], 0

    counts = durable(links.select("links").mapInPandas(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    other = F.col("pair").bitwiseAND((1 << 32) - 1)
    most = counts.groupBy(other.alias("b")).agg(F.max("n").alias("most"))  # a row for each token of B
    return durable(counts.join(most, other == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")))


def align(docs: DataFrame, a: Callable[[], Tokenizer], b: Callable[[], Tokenizer], by_end: bool = True,
          id_col: str = "doc_id", text_col: str = "text", share: float = SHARE,
          keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Token groups of every text, and how usual its links are in the corpus.

    ``a`` and ``b`` load the tokenizers in each task.  A link is a pair of
    tokens, one of each, that end together, or with ``by_end=False`` any two
    that overlap.  ``docs`` may hold any other columns.  Returns one row per
    input row: (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups).  ``groups`` lists ids as ``a1,a2|b1;a3|b2``; ``count_sum`` adds up
    how often each link's pair is linked in all texts, and ``n_best`` counts
    the links whose pair is the most frequent of its B token, ties included.
    A text that is null, empty or not given back byte by byte by both
    tokenizers has no tokens.  Repeated rows count as often as they come.
    ``keep`` says what to store of ``groups``, which is longer than the text.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Stretches(a(), b(), by_end)
        for batch in batches:
            for first, at, starts in _aligned(_texts(batch.column("text")), known):
                sums = _sums(known, at, starts)
                own = [at[s:e] if n else at[:0] for s, e, n in zip(starts, starts[1:], sums[:, 0])]
                groups = [";".join([known.groups[i] for i in o.tolist()]) for o in own]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(own)), *(pa.array(sums[:, i]) for i in range(4)), pa.array(groups, pa.string()),
                     pa.array([pack(known.links(o)) for o in own], pa.binary())], names=[*COLUMNS, "groups", "links"])
                if known.full():
                    known.clear()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = durable(texts.mapInArrow(aligned, ", ".join(f"{c} long" for c in COLUMNS) + ", groups string, links binary")
                    .select(F.monotonically_increasing_id().alias("row"), *COLUMNS, keep(F.col("groups")).alias("groups"), "links"))
    counts = link_counts(found)
    links = found.agg(F.sum("n_links")).first()[0] or 0
    usual = counts.where(F.col("n") >= links * share).orderBy("pair").toPandas()  # at most 1 / share rows
    pairs, n, best = (usual[c].to_numpy(np.int64) for c in ("pair", "n", "best"))

    def rated(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            out = []
            for row, data in zip(batch["row"], batch["links"]):
                own = unpack(data)
                at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
                known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                out.append((row, n[at[known]].sum(), best[at[known]].sum(), own[~known]))
            yield pd.DataFrame(out, columns=["row", "count_sum", "n_best", "rest"])

    rates = durable(found.select("row", "links").mapInPandas(rated, "row long, count_sum long, n_best long, rest array<long>"))
    # Links of the rarer pairs, none of which is in many places.
    rare = rates.select("row", F.explode("rest").alias("pair")).join(counts, "pair").select("row", F.col("n").alias("count_sum"), F.col("best").alias("n_best"))
    total = (rates.select("row", "count_sum", "n_best").unionByName(rare)
             .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return found.join(total, "row").select(*COLUMNS, "n_best", "count_sum", "groups")
