"""Benchmark decontamination: verification by brute force, recall on planted edits."""

import random

from demandspark.llm.decontaminate import best_match, contaminated, without_benchmark
from demandspark.llm.word_bytes import words


def plain_best(item, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min((d, j) for j, d in enumerate(row))


def test_bit_parallel_match():
    rng = random.Random(1)
    for _ in range(300):
        item = [rng.randrange(4) for _ in range(rng.randint(1, 80))]
        text = [rng.randrange(4) for _ in range(rng.randint(0, 90))]
        assert best_match(item, text) == plain_best(item, text)


def test_words(monkeypatch):
    text = "Héllo, WORLD 42! \n xé😀-b  ".encode()
    for piece in (3, 1 << 18):
        monkeypatch.setattr("demandspark.llm.word_bytes.PIECE", piece)
        hashes, starts, ends = words(text)
        assert [text[a:b].decode() for a, b in zip(starts, ends)] == ["Héllo", "WORLD", "42", "xé😀", "b"]
        assert hashes[1] == words(b"world")[0][0] and len(set(hashes.tolist())) == 5
    assert len(words(b"")[0]) == len(words(b" .,")[0]) == 0


def test_planted_passages(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [prose(rng.randint(14, 70)) for _ in range(60)]
    rows, planted = [], {}
    for i, item in enumerate(items):
        for edits in (0, len(item) // 12):
            changed = list(item)
            for j in rng.sample(range(len(item)), edits):
                changed[j] = "edited"
            planted[len(rows)] = i
            rows.append((len(rows), " ".join([*prose(rng.randint(0, 90)), *changed, *prose(rng.randint(0, 40))]), 0))
    clean = len(rows)
    rows += [(clean + i, " ".join(prose(200)), 0) for i in range(60)]
    rows += [(clean + 60, None, 0), (clean + 61, "", 0), (clean + 62, "é, " + " ".join(items[0]).upper(), 0), (None, " ".join(items[1]), 0)]
    planted |= {clean + 62: 0, None: 1}
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(t), 0) for i, t in enumerate(items)] + [(90, None, 0), (91, "w1 w2", 0), (92, "", 0)],
                                      "item_id long, text string, doc_id int")
    got = contaminated(docs, benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert found <= set(planted.items()) and len(found) >= 0.98 * len(planted)
    exact = next(r for r in got if r.doc_id == clean + 62)
    assert (exact.similarity, exact.start, exact.end) == (1.0, 3, 3 + len(" ".join(items[0])))
    left = without_benchmark(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r[0] for r in rows} - {d for d, _ in found} | {None}
    assert contaminated(docs, benchmark.limit(0)).count() == 0 and contaminated(docs.limit(0), benchmark).count() == 0


def found_share(spark, rng, items, copies):
    """Share of the items found in documents that hold a changed copy of each."""
    prose = lambda: [f"p{rng.randrange(400)}" for _ in range(rng.randint(0, 40))]
    docs = spark.createDataFrame([(i, " ".join([*prose(), *copy, *prose()])) for i, copy in enumerate(copies)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    assert found <= {(i, i) for i in range(len(items))}
    return len(found) / len(items)


def test_copies_without_their_opening(spark):
    rng = random.Random(8)
    items = [[f"w{rng.randrange(5000)}" for _ in range(n)] for n in (40, 59, 120, 250, 600) for _ in range(20)]
    missing = [item[len(item) // 5:] for item in items]
    rewritten = [["new"] * (len(item) // 5) + item[len(item) // 5:] for item in items]
    for copies in (missing, rewritten):
        share = found_share(spark, rng, items, copies)
        assert share >= 0.98, share


def test_copies_with_a_fifth_of_their_words_edited(spark):
    rng = random.Random(9)
    items = [[f"w{rng.randrange(5000)}" for _ in range(n)] for n in (10, 15, 20, 30, 45, 60) for _ in range(100)]
    copies = []
    for item in items:
        copy = list(item)
        for j in sorted(rng.sample(range(len(item)), len(item) // 5), reverse=True):
            copy[j:j + 1] = rng.choice([["new"], [], ["new", copy[j]]])  # replaced, left out, put in
        copies.append(copy)
    share = found_share(spark, rng, items, copies)
    assert share >= 0.98, share
