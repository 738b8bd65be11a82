"""Personal data: patterns against plain regular expressions, the random field on held-out forms.

All addresses and numbers here are made up for the tests.
"""

import random
import re

from demandspark.llm.personal_data import KINDS, Lattice, disguised, find, fit, harmless, luhn, more_spans, pattern_spans, span_text


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return [(k, *m.span()) for k, (p, ok) in enumerate(checks) for m in re.finditer(p, text) if ok(m[0])]


def card(rng, n=16):
    body = "".join(rng.choice("0123456789") for _ in range(n - 1))
    return next(body + d for d in "0123456789" if luhn(body + d))


def test_luhn():
    assert luhn("79927398713") and not luhn("79927398710")


def test_patterns_match_plain_expressions():
    rng = random.Random(1)
    parts = ["a@b.c", "x.y@", "@", "d-e.f", "1.2.3.4", "300.1.1.1", ".5", "1.2", "+1 (555) 123-4567", "+", "00", " ", "-", "é", "_", "%", "12", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice([*parts, card(rng), card(rng, 19)]) for _ in range(rng.randint(0, 12)))
        assert sorted(pattern_spans(text)) == plain_spans(text), text


def made_up(rng):
    kind = rng.randrange(4)
    n = lambda k: str(rng.randrange(10**(k - 1), 10**k))
    return kind, [f"{rng.choice(['ann', 'bo.li', 'kim'])}{n(2)}@mail{n(1)}.example.{rng.choice(['org', 'com'])}",
                  ".".join(str(rng.randint(1, 255)) for _ in range(4)), card(rng), f"+1 ({n(3)}) 555-{n(4)}"][kind]


def test_random_field_finds_held_out_forms(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("the report was sent to all of them and nobody at home saw it".split())
    prose = lambda: " ".join(word() for _ in range(rng.randint(3, 12)))
    docs = spark.createDataFrame([(i, f"{prose()} {made_up(rng)[1]} {prose()}", 0) for i in range(500)], "doc_id long, text string, kind int")
    weights = fit(docs, examples=100)
    right = extra = 0
    for _ in range(300):
        kind, found = made_up(rng)
        lead, put = prose() + " ", disguised(kind, found, rng)
        got = more_spans(lead + put + " " + prose(), [], weights)
        right += any(k == kind and abs(a - len(lead)) <= 1 and abs(b - len(lead) - len(put)) <= 1 for k, a, b in got)
        text = f"{prose()} {harmless(rng)} {prose()}"
        extra += bool(more_spans(text, pattern_spans(text), weights))
    assert right >= 0.9 * 300 and extra <= 0.05 * 300, (right, extra)

    for put in ("ann (at) mail.org", "ann at mail.org", "bo.li [at] mail.example.com", "kim @ mail.org"):
        assert more_spans(f"write to {put} today", [], weights) == [(0, 9, 9 + len(put))], put
    for text in ("visit us at example.com today", "it is sold at www.example.org now", "look at this. Then go"):
        assert more_spans(text, [], weights) == [], text

    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "é +1 (555) 555-1234", 0), (4, "kim at mail dot example dot org", 0),
                                 (5, "9" * 5000, 0), (5, "9" * 5000, 0)], "doc_id long, text string, spans int")
    got = [(r[0], r[1]) for r in find(odd, weights).select("doc_id", span_text("spans")).collect()]
    assert sorted(got, key=str) == sorted([(1, ""), (2, ""), (None, "phone:2:19"), (4, "email:0:31"), (5, ""), (5, "")], key=str)
    assert find(odd.limit(0), weights).count() == 0 and not fit(odd.limit(0)).any()


def test_best_spans_match_a_full_search():
    import numpy as np
    rng = np.random.default_rng(3)
    for text in ("1 2 3 4 5", "a at b dot 1 2", "+1 2-3 4"):
        lattice = Lattice(text)
        for _ in range(20):
            weights = rng.normal(size=(1 << 12, len(KINDS)))
            scores = weights[lattice.features].sum(axis=1).max(axis=1)

            def most(end):
                return max([0.0 if end == 0 else most(end - 1), *(most(a) + scores[s] for s, (a, b) in enumerate(lattice.spans) if b == end)])

            chosen = {(i, j) for _, i, j in lattice.best(weights)}
            total = sum(s for s, (a, b) in zip(scores, lattice.spans) if (a, b) in chosen)
            assert abs(total - most(len(lattice.tokens))) < 1e-9


def test_copies_of_a_document_are_one_example(spark, monkeypatch):
    used = []
    monkeypatch.setattr("demandspark.llm.personal_data.disguised", lambda kind, found, rng: used.append(found) or found)
    texts = [f"write to kim{i}@mail.example.org" for i in range(20)]
    fit(spark.createDataFrame([(t,) for t in texts for _ in range(30)], "text string"), examples=20, epochs=0)
    assert len(used) == len(set(used)) == 20
