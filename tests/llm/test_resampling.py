"""Importance resampling against a plain version."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from demandspark.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, rank string, n_words string"


def plain_ngrams(text, sizes):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[i:i + n]) for n in sizes for i in range(len(words) - n + 1)], len(words)


def plain_resample(docs, target, percent, min_words, sizes, buckets):
    bucket = lambda g: zlib.crc32(g.encode()) % buckets
    s = Counter(bucket(g) for _, text in docs for g in plain_ngrams(text, sizes)[0])
    t = Counter(bucket(g) for text in target for g in plain_ngrams(text, sizes)[0])
    s_all, t_all = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for doc_id, text in docs:
        grams, words = plain_ngrams(text, sizes)
        gains = [math.floor(1000 * math.log((t[bucket(g)] + 1) * s_all / ((s[bucket(g)] + 1) * t_all))) for g in grams]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, words, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows))


def made_up_docs():
    rng = np.random.default_rng(3)
    names = ["Apple", "pear", "fig", "Éclair", "x1", "über", "the", "of", "the_of", "日本"]
    docs = [(i, " ".join(rng.choice(names, rng.integers(1, 60)))) for i in range(150)]
    return docs + [(900, None), (901, ""), (902, " -- \t"), (903, "fig " * 3000), (904, docs[0][1]), (904, docs[0][1])]


def test_matches_the_plain_version(spark):
    docs, target = made_up_docs(), ["fig fig apple", "The fig", None]
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for sizes in (range(1, 2), range(1, 4)):
        got = resampling.resample(frame, wanted, 40, 20, sizes, buckets=50)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_resample(docs, target, 40, 20, sizes, 50), key=str)


def test_cut_texts_count_every_ngram_once(monkeypatch):
    texts = [t and t.encode() for _, t in made_up_docs()]
    whole = sum(np.bincount(b, weights=c, minlength=97) for _, _, b, c in resampling._ngrams(texts, range(1, 4), 97))
    monkeypatch.setattr(resampling, "PIECE", 50)
    cut = sum(np.bincount(b, weights=c, minlength=97) for _, _, b, c in resampling._ngrams(texts, range(1, 4), 97))
    assert (whole == cut).all() and whole.sum() > 10_000


def test_equal_keys_of_different_words_get_their_own_slots():
    words = [b"aa", b"bb", b"a", b"bb", b"aa", b"cc"]
    ends = np.cumsum([len(w) for w in words])
    slots, holder = resampling.intern_spans(b"".join(words), ends - [len(w) for w in words], ends, np.full(6, 7, np.uint64))
    assert slots[0] == slots[4] and slots[1] == slots[3] and len(set(slots.tolist())) == 4
    assert all(words[holder[s]] == w for s, w in zip(slots, words))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(None, "a " * 30, "", "")], SCHEMA)
    assert resampling.resample(none, one).count() == 0
    assert [r["rank"] for r in resampling.resample(one, none, percent=100).collect()] == [1]
