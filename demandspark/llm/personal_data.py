"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their standard forms.  The random field finds the same in other forms ("ann at
mail dot org", a phone number without its plus).  It scores whole spans, by
their shape and what stands before them, and dynamic programming picks the best
set of spans with their kinds.  It learns from what the patterns find in the
corpus, rewritten into such forms, and from numbers that are nothing of the kind.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandspark.llm.components import durable

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Personal data in standard form, by kind and start."""
    spans = [(0, a, b) for a, b in _emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    return spans + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


# --- spans in other forms -----------------------------------------------------

#: Places worth a look: long numbers with breaks, spelt-out or spaced-out addresses.
CLUES = re.compile(r"\d[\d ().\-/\[\]]{5,}\d|\b[dD][oO][tT]\b|\s@\s|\b[aA][tT]\b\W{0,3}[A-Za-z0-9-]+\.[A-Za-z0-9]")
#: Words before "at" and a web site, where no mailbox is named.
ORDINARY = tuple("us it them me him her you this that more online available sold hosted found website site page look is are was "
                 "be live here out info details published shop store read one and or work works worked".split())
#: Code points looked at around a clue, tokens of a span at most, features hashed to.
AROUND, LONGEST, WEIGHTS = 40, 15, 1 << 12
TOKEN = re.compile(r"\d+|[^\W\d_]+|[^\w\s]|_")


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches around clues, merged where they meet."""
    out: list[tuple[int, int]] = []
    for m in CLUES.finditer(text):
        start, end = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


class Lattice:
    """The candidate spans of a stretch of text with the features of each."""

    def __init__(self, text: str):
        self.tokens = [(m[0], *m.span()) for m in TOKEN.finditer(text)]
        words = [t.lower() for t, *_ in self.tokens]
        signs = [t.isdecimal() or t in ("at", "dot", "@") or t == "." and self._joins(i) for i, t in enumerate(words)]
        found, features = [], []
        for i, first in enumerate(words):
            if not (first.isalnum() or first in "+("):
                continue
            before = words[i - 1] if i else "^"
            for j in range(i + 3, min(len(words), i + LONGEST) + 1):
                if words[j - 1].isalnum() and sum(signs[i:j]) >= 2:
                    found.append((i, j))
                    features.append(self._features(words[i:j], before, words[j] if j < len(words) else "$",
                                                   text[self.tokens[i][1]:self.tokens[j - 1][2]]))
        self.spans = np.array(found, np.int64).reshape(-1, 2)
        self.features = np.array([[zlib.crc32(f"{n}={x}".encode()) % WEIGHTS for n, x in enumerate(row)]
                                  for row in features], np.int64).reshape(len(found), -1 if found else 1)

    def _joins(self, i: int) -> bool:
        """Whether token i stands between two words without a space, like a domain's dot."""
        around = self.tokens[max(i - 1, 0):i + 2]
        return (len(around) == 3 and around[0][0].isalnum() and around[2][0].isalnum()
                and around[0][2] == around[1][1] and around[1][2] == around[2][1])

    @staticmethod
    def _features(span: list[str], before: str, after: str, text: str) -> list:
        groups = [w for w in span if w.isdecimal()]
        digits, letters = "".join(groups), [w for w in span if w.isalpha()]
        marks = "".join(sorted({w for w in span if not w.isalnum()}))
        at, dots = sum(w in ("at", "@") for w in span), sum(w in ("dot", ".") for w in span)
        mail = (at, min(dots, 3), span[-2] in ("dot", ".", "]", ")"), span[1] in ("at", "@", "[", "(", ".", "dot") or span[1].isdecimal())
        octets = len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
        card = 16 <= len(digits) <= 19 and luhn(digits)
        edge = (before.isdecimal() or before in "+.-/(", after.isdecimal() or after in ".-/")
        return [
            (len(letters) > 0, at > 0, len(digits)), (octets, not letters, marks), (card, not letters), mail,
            (bool(letters), tuple(len(g) for g in groups[:6])), (span[0] if not span[0].isdecimal() else len(span[0]), bool(letters)),
            (edge, bool(letters)), before if before.isalpha() else "-", (len(span), bool(letters)), (digits[:2] == "00", len(digits) > 9, bool(letters)),
            (mail, edge), (card, octets, 8 <= len(digits) <= 15, bool(letters), edge), "always", text.count(" "),
            len([w for w in letters if w not in ("at", "dot")]), (at > 0, span[0] in ORDINARY, span[1] in ("at", "@", "(", "[")),
        ]

    def best(self, weights: np.ndarray) -> list[tuple[int, int, int]]:
        """The spans, with kinds, that together score highest: (kind, first token, last token + 1)."""
        scores = weights[self.features].sum(axis=1)
        kinds, tops = scores.argmax(axis=1), scores.max(axis=1)
        by_end: dict[int, list[int]] = {}
        for s in np.flatnonzero(tops > 0).tolist():  # a span below 0 loses to none
            by_end.setdefault(int(self.spans[s, 1]), []).append(s)
        total, chosen = [0.0], [-1]
        for end in range(1, len(self.tokens) + 1):
            top, own = max([(total[end - 1], -1), *((total[self.spans[s, 0]] + tops[s], s) for s in by_end.get(end, ()))])
            total.append(top)
            chosen.append(own)
        out, end = [], len(self.tokens)
        while end:
            s = chosen[end]
            if s >= 0:
                out.append((int(kinds[s]), *self.spans[s].tolist()))
            end = int(self.spans[s, 0]) if s >= 0 else end - 1
        return out[::-1]

    def gradient(self, weights: np.ndarray, true: set[tuple[int, int, int]]) -> np.ndarray:
        """For each span and kind: whether it is true, less its probability."""
        scores = weights[self.features].sum(axis=1)
        whole = np.logaddexp.reduce(scores, axis=1).tolist()
        spans, n = self.spans.tolist(), len(self.tokens)
        ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
        ending, starting = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
        for s, (a, b) in enumerate(spans):
            ending[b].append(s)
            starting[a].append(s)
        for i in range(1, n + 1):
            ahead[i] = float(np.logaddexp.reduce([ahead[i - 1], *(ahead[spans[s][0]] + whole[s] for s in ending[i])]))
        for i in range(n - 1, -1, -1):
            behind[i] = float(np.logaddexp.reduce([behind[i + 1], *(behind[spans[s][1]] + whole[s] for s in starting[i])]))
        outside = np.array([ahead[a] + behind[b] - ahead[n] for a, b in spans])
        slope = -np.exp(scores + outside[:, None])
        for s, (a, b) in enumerate(spans):
            for kind in range(len(KINDS)):
                slope[s, kind] += (kind, a, b) in true
        return slope


def disguised(kind: int, found: str, rng: random.Random) -> str:
    """The same personal data in a form that the patterns don't find."""
    digits = _digits(found)
    if kind == 0:
        # Not every address has as many parts as the corpus's.
        local, domain = rng.choice([found, re.sub("[0-9]", "", found)]).split("@")
        local = rng.choice([local, re.split("[._%+-]", local)[0] or local])
        domain = rng.choice([domain, ".".join(domain.split(".")[-2:])])
        found = f"{local}@{domain}"
        at, dot = rng.choice([(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" @ ", " . "), (" AT ", " DOT "),
                              (" at ", "."), (" (at) ", "."), ("[at]", "."), (" @ ", ".")])
        return found.replace("@", at).replace(".", dot)
    if kind == 1:
        return rng.choice([" . ", "[.]", "(.)"]).join(found.split("."))
    if kind == 2:
        return rng.choice([".", "/", " - "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    local = f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}"
    return rng.choice([local, f"00{digits[:-10]} {digits[-10:-7]} {digits[-7:-4]} {digits[-4:]}", local.replace("(", "").replace(") ", "-")])


def harmless(rng: random.Random) -> str:
    """A number that is no personal data."""
    n = lambda k: str(rng.randrange(10**(k - 1), 10**k))
    return rng.choice([
        lambda: f"{n(4)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}", lambda: f"{n(3)}.{n(3)}.{n(3)},{n(2)}", lambda: n(rng.randint(7, 20)),
        lambda: f"{n(1)}.{n(2)}.{n(4)}", lambda: f"{n(4)} {n(4)} {n(4)} {n(4)}", lambda: f"{n(2)}/{n(2)}/{n(4)}", lambda: f"{n(3)}.{n(3)}.{n(4)}.{n(1)}",
        lambda: f"{n(4)}-{n(4)}", lambda: f"{n(1)},{n(3)},{n(3)}", lambda: f"look at the dot on page {n(2)}",
        *[lambda: f"{rng.choice(ORDINARY)} at {rng.choice(['www.', 'shop.', ''])}site{n(1)}.{rng.choice(['com', 'org'])}"] * 2])()


def fit(docs: DataFrame, examples: int = 400, epochs: int = 6, text_col: str = "text") -> np.ndarray:
    """Weights learned from at most ``examples`` different findings of each kind, chosen by
    a hash of the text; all 0 if there are none.

    Each finding is put back into its surroundings in another form; as many
    harmless numbers are put into others.
    """
    weights = np.zeros((WEIGHTS, len(KINDS)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, text[max(0, a - AROUND):a], text[a:b], text[b:b + AROUND])
                    for text in batch.column("text").to_pylist() for k, a, b in pattern_spans(text) if b - a < 100]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, (pa.int32(), *[pa.string()] * 3))],
                                             names=["kind", "before", "found", "after"])

    findings = durable(docs.where(F.col(text_col).rlike("[0-9@]")).select(F.col(text_col).alias("text"))
                               .mapInArrow(find, "kind int, before string, found string, after string").distinct())
    order = F.xxhash64("found", "before", "after")
    rows = [r for k in range(len(KINDS))
            for r in findings.where(F.col("kind") == k).orderBy(order, "found", "before").limit(examples).collect()]
    rng = random.Random(1)
    lessons = []
    for kind, before, found, after in rows:
        for put, true_kind in ((disguised(kind, found, rng), kind), (harmless(rng), None), (found, kind)):
            lattice = Lattice(before + put + after)
            a, b = len(before), len(before) + len(put)
            inside = [i for i, (_, s, e) in enumerate(lattice.tokens) if s < b and e > a]
            true = {(true_kind, inside[0], inside[-1] + 1)} if true_kind is not None and inside else set()
            if len(lattice.spans):
                lessons.append((lattice, true))
    squares = np.full_like(weights, 1e-6)
    for _ in range(epochs):
        rng.shuffle(lessons)
        for lattice, true in lessons:
            slope = lattice.gradient(weights, true)
            busy = np.flatnonzero(np.abs(slope).max(axis=1) > 1e-3)
            if not len(busy):
                continue
            rows_, where = np.unique(lattice.features[busy], return_inverse=True)
            step = np.zeros((len(rows_), len(KINDS)))
            np.add.at(step, where.reshape(len(busy), -1), slope[busy][:, None, :])
            step -= 1e-3 * weights[rows_]
            squares[rows_] += step**2
            weights[rows_] += 0.3 * step / np.sqrt(squares[rows_])
    return weights


def more_spans(text: str, known: list[Span], weights: np.ndarray) -> list[Span]:
    """Spans that the random field finds besides the known ones."""
    out = []
    for start, end in regions(text):
        lattice = Lattice(text[start:end])
        if not len(lattice.spans):
            continue
        for kind, i, j in lattice.best(weights):
            a, b = start + lattice.tokens[i][1], start + lattice.tokens[j - 1][2]
            if all(b <= x or a >= y for _, x, y in known):
                out.append((kind, a, b))
    return out


def find(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text, null counting as empty.

    Returns one row per input row: (doc_id, patterned, spans), both arrays of
    (kind, start, end) in code points, by kind as in KINDS and start.
    ``patterned`` has what is in standard form, ``spans`` that and what the
    random field adds; added spans overlap no others.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    named = lambda found: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in found]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, every = [], []
            for text in batch.column("text").to_pylist():
                known = sorted(pattern_spans(text or ""))
                base.append(named(known))
                every.append(named(sorted(known + more_spans(text or "", known, weights))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, spans), pa.array(every, spans)],
                                             names=["doc_id", "patterned", "spans"])

    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(search, f"doc_id long, patterned {kind}, spans {kind}"))


def span_text(spans) -> F.Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
