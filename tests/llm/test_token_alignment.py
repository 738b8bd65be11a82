"""Token alignment against a plain version that encodes whole texts."""

import os
from collections import Counter

import pyarrow.parquet as pq

from demandspark.llm import token_alignment as alignment

A = lambda: alignment.byte_level(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
B = lambda: alignment.sentence_piece(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
ODD = [None, "", " ", "  two  spaces ", "line\nbreak \n next", "a▁b and more", "<|endoftext|> </s> <0x0A> <unk>", "naïve 日本語 😀 é",
       "don't can't  I'll", "\x00\x01 tab\tx", "1234567890 " * 40, "x" * 500, "  no break em   x", " lead", "trail ", "a \x1c b\x85 c"]


def plain_alignment(texts, by_end=True):
    """Per text: tokens of each side, groups as text, links."""
    a, b = A(), B()
    out = []
    for text in texts:
        sides = []
        for t in (a, b):
            ids = t.encode([text])[0] if text else []
            at, spans = 0, []
            for i in ids:
                spans.append((i, at, at + len(t.pieces[i])))
                at += len(t.pieces[i])
            sides.append(spans if b"".join(t.pieces[i] for i in ids) == b" " + (text or "").encode() else None)
        left, right = sides if None not in sides else ([], [])
        ends = sorted({s[2] for s in left} & {s[2] for s in right})
        groups = [[",".join(str(i) for i, _, e in side if low < e <= high) for side in (left, right)]
                  for low, high in zip([0, *ends], ends)]
        links = [(x[0], y[0]) for x in left for y in right
                 if (x[2] == y[2] if by_end else x[1] < y[2] and y[1] < x[2])]
        out.append((len(left), len(right), ";".join("|".join(g) for g in groups), links))
    return out


def plain_rows(texts, by_end=True):
    found = plain_alignment(texts, by_end)
    counts = Counter(link for *_, links in found for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(i, a, b, groups.count(";") + bool(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
             sum(counts[x] for x in links), groups) for i, (a, b, groups, links) in enumerate(found)]


def given_texts(sf001, n):
    return pq.read_table(os.path.join(sf001, "documents.parquet"))["text"].to_pylist()[:n]


def test_matches_whole_texts_encoded_at_once(spark, sf001):
    texts = ODD + sorted(given_texts(sf001, 150), key=len)[:40] + ["rare words", "rare words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("rest", alignment.F.lit("x")).repartition(3)
    # Pairs known to all tasks: nearly all, few, none.
    for by_end, share in ((True, alignment.SHARE), (True, 0.01), (False, 2)):
        got = sorted(map(tuple, alignment.align(docs, A, B, by_end, share=share).collect()))
        assert got == plain_rows(texts, by_end)


def test_long_texts_and_a_full_store(sf001, monkeypatch):
    texts = [" ".join(t for t in given_texts(sf001, 60)), *given_texts(sf001, 30)]
    for name, value in (("PIECE", 3000), ("KEPT", 400), ("AT_ONCE", 37)):
        monkeypatch.setattr(alignment, name, value)
    known = alignment.Stretches(A(), B(), True)
    written = []
    for _, at, starts in alignment._aligned(texts, known):
        written += [";".join(known.groups[i] for i in at[s:e]) for s, e in zip(starts, starts[1:])]
        if known.full():
            known.clear()
    assert written == list(plain_groups(texts))


def plain_groups(texts):
    a, b = A(), B()
    for text in texts:
        ends, ids = [], []
        for t in (a, b):
            found = t.encode([text])[0]
            at = 0
            ends.append([at := at + len(t.pieces[i]) for i in found])
            ids.append(found)
        common, parts, i, j = sorted(set(ends[0]) & set(ends[1])), [], 0, 0
        for end in common:
            k, m = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
            parts.append(",".join(map(str, ids[0][i:k])) + "|" + ",".join(map(str, ids[1][j:m])))
            i, j = k, m
        yield ";".join(parts)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(none, A, B).count() == 0
    only_null = spark.createDataFrame([(None, None)], "doc_id long, text string")
    assert [tuple(r) for r in alignment.align(only_null, A, B).collect()] == [(None, 0, 0, 0, 0, 0, 0, "")]
