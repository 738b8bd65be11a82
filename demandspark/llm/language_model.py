"""Log-probability of texts under a word-pair model learned from the corpus.

Texts are turned into blocks of word numbers once.  A block asks for each of
its different word pairs once, so no word or pair, however common, is sent more
often than there are blocks.  The pairs are dealt to shards by their first
word.  A shard adds up the training counts, stores the smoothed probabilities
as a trie of Elias-Fano coded levels, and answers every block from it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandspark.llm.components import durable
from demandspark.llm.packed_arrays import pack, unpack

#: Bytes of text in a block, tokens of the corpus for each shard, entries coded together.
BLOCK, SHARD, PART = 1 << 23, 1 << 21, 1 << 14
#: Words with at least this share of all tokens have the pairs they begin dealt to all shards.
HOT = 1 / 4096
#: First two words of every block: what comes before a text, and its end.
START, END = 0, 1
#: Bits of a word's hash, and of a second word's among those that follow the same first word.
WORD_BITS, NEXT_BITS = 62, 40
#: Steps of the stored probabilities' common logarithm; code 0 is for pairs never seen.
STEP = 1 / 4096
SPACES = b" \t\n\r\x0b\x0c"


def elias_fano(values: np.ndarray) -> bytes:
    """Non-decreasing integers: their low bits side by side, and the rest in unary as gaps."""
    n, top = len(values), int(values[-1] - values[0])
    low = max(0, (top // n).bit_length() - 1)
    rest = values - values[0]
    lows = np.packbits((rest[:, None] >> np.arange(low) & 1).astype(np.uint8))
    high = np.zeros((top >> low) + n, np.uint8)
    high[(rest >> low) + np.arange(n)] = 1
    return np.array([values[0], n, low, len(lows)], np.int64).tobytes() + lows.tobytes() + np.packbits(high).tobytes()


def from_elias_fano(data: np.ndarray) -> np.ndarray:
    first, n, low, size = data[:32].view(np.int64).tolist()
    lows = np.unpackbits(data[32:32 + size], count=n * low).reshape(n, low) @ (1 << np.arange(low)) if low else 0
    ones = np.flatnonzero(np.unpackbits(data[32 + size:]))
    return (ones - np.arange(n) << low | lows) + first


class Level:
    """Sorted integers in a memory-mapped file, coded in parts; only the first of each part is in memory."""

    def __init__(self, values: np.ndarray):
        self.first = values[::PART]
        with tempfile.TemporaryFile() as f:
            self.at = np.cumsum([0, *(f.write(elias_fano(values[i:i + PART])) for i in range(0, len(values), PART))])
            f.flush()
            self.data = np.memmap(f, np.uint8, "r") if len(values) else np.empty(0, np.uint8)

    def part(self, i: int) -> np.ndarray:
        return from_elias_fano(np.array(self.data[self.at[i]:self.at[i + 1]]))

    def successors(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first value not below each of the sorted ``wanted``, and
        whether it is equal; for levels in which no value repeats."""
        place, equal = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        bounds = [0, *np.searchsorted(wanted, self.first[1:]), len(wanted)]
        for i in range(len(self.first)):
            own = slice(bounds[i], bounds[i + 1])
            if own.start < own.stop:
                values = self.part(i)
                found = np.searchsorted(values, wanted[own])
                equal[own] = values[np.minimum(found, len(values) - 1)] == wanted[own]
                place[own] = found + i * PART
        return place, equal

    def values(self, places: np.ndarray) -> np.ndarray:
        """The values at sorted ``places``."""
        bounds = np.searchsorted(places, np.arange(len(self.first) + 1) * PART)
        return np.concatenate([np.empty(0, np.int64), *(self.part(i)[places[s:e] - i * PART]
                                                       for i, (s, e) in enumerate(zip(bounds, bounds[1:])) if s < e)])


class Trie:
    """First words, a pointer from each to the words that follow it, and the
    quantised probabilities of those; ``totals`` are the first words' counts.
    Pairs come in order and may repeat."""

    def __init__(self, first: np.ndarray, following: np.ndarray, n: np.ndarray, hot: tuple[np.ndarray, np.ndarray], prior: float):
        new = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(following, prepend=-1) != 0))
        first, following = first[new], following[new]
        n = np.add.reduceat(n, new) if len(new) else n
        start = np.flatnonzero(np.diff(first, prepend=-1))
        own = np.add.reduceat(n, start) if len(start) else n
        known, total = counts_of(first[start], hot)
        totals = np.where(known, total, own)
        context = np.repeat(np.arange(len(start)), np.diff([*start, len(first)]))
        self.words, self.pointers = Level(first[start]), Level(np.array([*start, len(first)]))
        self.totals = Level(np.cumsum([0, *totals]))
        # Hashes relative to the first word, in one sorted run.
        self.following = Level(context << NEXT_BITS | following)
        self.codes = 1 + np.minimum(np.round(-np.log10(n / (totals[context] + prior)) / STEP), 65534).astype(np.uint16)
        self.rare = int((~known).sum())

    def look_up(self, first: np.ndarray, degree: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of sorted first words, and codes of the pairs they begin (``degree`` for each, sorted)."""
        place, known = self.words.successors(first)
        at = place[known]
        totals = np.zeros(len(first), np.int64)
        totals[known] = self.totals.values(at + 1) - self.totals.values(at)
        end = np.zeros(len(first), np.int64)
        end[known] = self.pointers.values(at + 1)
        asked = np.repeat(known, degree)
        found, equal = self.following.successors(np.repeat(place, degree)[asked] << NEXT_BITS | following[asked])
        equal &= found < np.repeat(end, degree)[asked]
        codes = np.zeros(len(following), np.uint16)
        codes[np.flatnonzero(asked)[equal]] = self.codes[found[equal]]
        return totals, codes


def counts_of(words: np.ndarray, hot: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word is among the sorted ``hot`` ones, and its count there."""
    at = np.minimum(np.searchsorted(hot[0], words), len(hot[0]) - 1)
    known = hot[0][at] == words
    return known, np.where(known, hot[1][at], 0)


def _word_numbers(text: bytes, index: dict[bytes, int]) -> np.ndarray:
    """Number of each word of a text; new words get the next numbers."""
    found, at = [], 0
    while at < len(text):
        end = at + BLOCK
        while end < len(text) and text[end] not in SPACES:
            end += 1
        found.append(np.array([index.setdefault(w, len(index)) for w in text[at:end].lower().split()], np.uint32))
        at = end
    return np.concatenate([*found, np.array([END], np.uint32)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def block(ids, learn, texts, index):
        tokens = np.concatenate(texts)
        words = [START, END, *(max(2, xxhash.xxh64_intdigest(w) >> 64 - WORD_BITS) for w in list(index)[2:])]
        trained = np.bincount(tokens, np.repeat(learn, [len(t) for t in texts]), len(words)).astype(np.int64)
        trained[START] = trained[END]
        return pa.RecordBatch.from_pylist([{
            "ids": ids, "learn": learn, "sizes": [len(t) for t in texts], "words": np.array(words, np.int64).tobytes(),
            "trained": pack(trained), "tokens": pack(tokens)}], schema=BLOCK_SCHEMA)

    new = lambda: ([], [], [], {b"": START, b" ": END})
    ids, learn, texts, index = new()
    size = 0
    for batch in batches:
        for doc_id, use, text in zip(*(batch.column(c) for c in ("doc_id", "learn", "text"))):
            text = text.as_py() or b""
            ids.append(doc_id.as_py())
            learn.append(use.as_py())
            texts.append(_word_numbers(text, index))
            size += len(text)
            if size >= BLOCK:
                yield block(ids, learn, texts, index)
                ids, learn, texts, index = new()
                size = 0
    if ids:
        yield block(ids, learn, texts, index)


BLOCK_SCHEMA = pa.schema([("ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())),
                          ("words", pa.binary()), ("trained", pa.binary()), ("tokens", pa.binary())])


class Pairs:
    """The different word pairs of a block in the order in which shards are asked for them."""

    def __init__(self, row, hot: np.ndarray, shards: int):
        self.words = np.frombuffer(row.words, np.int64)
        self.sizes = np.asarray(row.sizes, np.int64)
        self.tokens = unpack(row.tokens, np.uint32).astype(np.int64)
        self.before = np.concatenate([[START], self.tokens[:-1]])
        self.before[np.cumsum(self.sizes)[:-1]] = START
        pair, where = np.unique(self.before * len(self.words) + self.tokens, return_inverse=True)
        first = pair // len(self.words)
        following = self.words[pair % len(self.words)] >> WORD_BITS - NEXT_BITS
        following[pair % len(self.words) < 2] = pair[pair % len(self.words) < 2] % len(self.words)
        key = self.words[first]
        shard = np.where(np.isin(key, hot), key ^ following * 0x9E3779B1, key) % shards
        order = np.lexsort((following, key, shard))
        self.first, self.key, self.following, self.shard = first[order], key[order], following[order], shard[order]
        self.where = np.argsort(order)[where]  # place of each token's pair

    def parts(self) -> Iterator[tuple[int, slice, np.ndarray]]:
        """(shard, its pairs, where each first word's begin)."""
        bounds = np.flatnonzero(np.diff(self.shard, prepend=-1, append=-1))
        for s, e in zip(bounds.tolist(), bounds[1:].tolist()):
            yield int(self.shard[s]), slice(s, e), s + np.flatnonzero(np.diff(self.key[s:e], prepend=-1))


def score(docs: DataFrame, learn: Column, prior: float = 300.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Common logarithm of every text's probability.

    The model learns from the rows where ``learn`` holds (null: it doesn't);
    ``docs`` may have any other columns.  Tokens are words in lower case (A-Z
    only), then one end.  A word's probability after another is its share
    there, mixed with its share in the whole corpus, which counts as ``prior``
    more occurrences.  Returns one row per input row: (doc_id, learned,
    n_tokens, n_known, train_tokens, base_score, score).  ``n_known`` are the
    tokens that training texts have; ``base_score`` uses shares in the whole
    corpus alone, with one added to every count and one unknown word.  Null
    and empty texts have just the end; repeated rows count each time; with
    nothing to learn from, all words are unknown.
    """
    blocks = durable(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                    F.col(text_col).cast("binary").alias("text"))
        .mapInArrow(_blocks, "ids array<long>, learn array<boolean>, sizes array<long>, words binary, trained binary, tokens binary")
        .withColumn("block", F.monotonically_increasing_id()))

    def usual(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for row in batch.itertuples():
                n = unpack(row.trained)
                many = np.flatnonzero(n >= max(1, n[1:].sum() * HOT / 2))
                yield pd.DataFrame({"word": np.frombuffer(row.words, np.int64)[many], "n": n[many]})

    of_all = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens")).first()["tokens"] or 0
    maybe = blocks.select("words", "trained").mapInPandas(usual, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    hot = np.unique([START, END, *(r.word for r in maybe.where(F.col("n") >= of_all * HOT).collect())])  # at most 1 / HOT

    def exact(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for row in batch.itertuples():
                words, n = np.frombuffer(row.words, np.int64), unpack(row.trained)
                own = np.isin(words, hot)
                yield pd.DataFrame({"word": [*words[own], -1], "n": [*n[own], n[1:].sum()]})

    counted = {r.word: r.n for r in blocks.select("words", "trained").mapInPandas(exact, "word long, n long")
               .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    trained = counted.get(-1, 0)
    common = hot, np.array([counted.get(w, 0) for w in hot.tolist()], np.int64)
    shards = max(1, -(-of_all // SHARD))

    def ask(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for row in batch.itertuples():
                pairs = Pairs(row, hot, shards)
                n = np.bincount(pairs.where, np.repeat(np.asarray(row.learn, bool), pairs.sizes), len(pairs.key)).astype(np.uint32)
                yield pd.DataFrame([{
                    "shard": shard, "block": row.block, "first": pairs.key[begin].tobytes(),
                    "degree": pack(np.diff([*begin, own.stop])),
                    "following": pairs.following[own].view(np.uint8).reshape(-1, 8)[:, :NEXT_BITS // 8].tobytes(),
                    "n": pack(n[own])} for shard, own, begin in pairs.parts()])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        requests = []
        for row in asked.itertuples():
            n = unpack(row.n, np.uint32)
            following = np.zeros((len(n), 8), np.uint8)
            following[:, :NEXT_BITS // 8] = np.frombuffer(row.following, np.uint8).reshape(-1, NEXT_BITS // 8)
            requests.append((np.frombuffer(row.first, np.int64), unpack(row.degree), following.view(np.int64).ravel(), n))
        first, following, n = (np.concatenate(c) for c in zip(*((np.repeat(f, d), g, n) for f, d, g, n in requests)))
        order = np.lexsort((following, first))
        first, following, n = first[order], following[order], n[order].astype(np.int64)
        trie = Trie(first[n > 0], following[n > 0], n[n > 0], common, prior)
        # All blocks' pairs are looked up in one run over the trie.
        begin = np.flatnonzero(np.diff(first, prepend=-1))
        totals, found = trie.look_up(first[begin], np.diff([*begin, len(first)]), following)
        codes = np.empty(len(found), np.uint16)
        codes[order] = found
        ends = np.cumsum([len(r[3]) for r in requests])
        return pd.DataFrame({"block": asked["block"], "shard": asked["shard"],
                             "totals": [pack(totals[np.searchsorted(first[begin], r[0])]) for r in requests],
                             "codes": [pack(codes[e - len(r[3]):e]) for e, r in zip(ends, requests)],
                             "words": [trie.rare] + [0] * (len(requests) - 1)})

    answers = durable(
        blocks.mapInPandas(ask, "shard long, block long, first binary, degree binary, following binary, n binary")
        .groupBy("shard").applyInPandas(answer, "block long, shard long, totals binary, codes binary, words long"))
    different = (answers.agg(F.sum("words")).first()[0] or 0) + int((common[1][hot != START] > 0).sum())
    log_all = np.log10(trained + different + 1)

    def scored(own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = next(own.itertuples())
        pairs = Pairs(row, hot, shards)
        count = counts_of(pairs.words, common)[1]
        codes = np.zeros(len(pairs.key), np.uint16)
        by_shard = {a.shard: a for a in found.itertuples()}
        for shard, part, begin in pairs.parts():
            codes[part] = unpack(by_shard[shard].codes, np.uint16)
            rare = ~np.isin(pairs.key[begin], hot)
            count[pairs.first[begin[rare]]] = unpack(by_shard[shard].totals)[rare]
        share = (count + 1) / (trained + different + 1)
        seen = np.where(codes, 10.0 ** ((1 - codes.astype(np.int64)) * STEP), 0)
        p = np.log10(seen[pairs.where] + (prior / (count + prior))[pairs.before] * share[pairs.tokens])
        start = np.cumsum(pairs.sizes) - pairs.sizes
        add = lambda x: np.add.reduceat(x, start)
        return pd.DataFrame({
            "doc_id": pd.array(row.ids, "Int64"), "learned": row.learn, "n_tokens": pairs.sizes,
            "n_known": add((count > 0).astype(np.int64)[pairs.tokens]), "train_tokens": trained,
            "base_score": add(np.log10(count + 1)[pairs.tokens]) - pairs.sizes * log_all, "score": add(p)})

    return blocks.drop("trained").groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        scored, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
