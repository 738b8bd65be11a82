"""License notices in texts, found by fingerprints and measured by alignment.

Templates are reduced to winnowed fingerprints: of every few successive word
runs the one with the smallest hash.  Any passage of RUN + WINDOW - 1 words that
a text shares with a template, or a whole template of RUN words, holds one of
them.  The runs of a text that the inverted index knows pick a template and a
place, and a banded alignment of words then says how much of the template is
there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandspark.llm.license_texts import TEMPLATES
from demandspark.llm.word_bytes import blobs, mixed, words

#: Words of a fingerprint, and successive runs of which one is kept.
RUN, WINDOW = 3, 2
#: Words that text and template may get out of step by.
BAND = 12
FOUND = "doc_id long, license string, template int, coverage double, matched int, start long, end long"


def run_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hash of the RUN words from each word on."""
    n = max(len(hashes) - RUN + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(RUN):
        runs = mixed(runs + hashes[i:i + n], i)
    return runs


def winnow(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, word where it begins), the smallest run hash of each window."""
    runs = run_hashes(hashes)
    if not len(runs):
        return runs, np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, min(WINDOW, len(runs)))
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return runs[at], at


def align(template: list[int], text: list[int], shift: int) -> tuple[int, int, int]:
    """Best local alignment within BAND words of the diagonal ``shift`` (text
    place less template place): matched words, first and last text word + 1.

    A match scores 1; a word replaced, left out or put in costs 1.
    """
    best, row = (0, 0, 0, 0), {}
    for i, word in enumerate(template):
        new: dict[int, tuple[int, int, int]] = {}  # text word: (score, matched, first text word)
        for j in range(max(0, i + shift - BAND), min(len(text), i + shift + BAND + 1)):
            before = row.get(j - 1, (0, 0, j))
            ways = [(before[0] + 1, before[1] + 1, before[2])] if text[j] == word else [(before[0] - 1, *before[1:])]
            ways += [(w[0] - 1, *w[1:]) for w in (row.get(j), new.get(j - 1)) if w]
            way = max(ways)
            if way[0] > 0:
                new[j] = way
                if way[:2] > best[:2]:
                    best = (*way, j + 1)
        row = new
    return best[1:]


class TemplateIndex:
    """Inverted index from fingerprints to the templates that hold them."""

    def __init__(self, templates: dict[str, list[str]]):
        self.templates = [(name, i, words(text.encode())[0]) for name, texts in templates.items() for i, text in enumerate(texts)]
        self.places = defaultdict(list)
        for t, (_, _, own) in enumerate(self.templates):
            for print_, at in zip(*(x.tolist() for x in winnow(own))):
                self.places[print_].append((t, at))
        self.places = dict(self.places)
        self.bitmap = np.zeros(1 << 20, bool)
        self.bitmap[np.array(list(self.places), np.uint64) & np.uint64((1 << 20) - 1)] = True

    def candidates(self, hashes: np.ndarray, limits: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, template, text place less template place, to half a band);
        ``limits`` are the first words of the texts."""
        runs = run_hashes(hashes)
        out = set()
        known = np.flatnonzero(self.bitmap[runs & np.uint64((1 << 20) - 1)])
        for i, doc in zip(known.tolist(), (np.searchsorted(limits, known, "right") - 1).tolist()):
            for t, place in self.places.get(int(runs[i]), ()):
                out.add((doc, t, (i - place) // (BAND // 2) * (BAND // 2)))
        return out


def scan(docs: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = 0.8,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices of which a text has ``coverage`` of the words or more.

    ``templates`` maps a license to the wordings of its notice (default:
    ``license_texts.TEMPLATES``); they go to every executor.  Case and
    punctuation don't count.  Returns (doc_id, license, template, coverage,
    matched, start, end) for each place: number of the wording, matched words,
    span in code points.  Of places that overlap the one with most matched
    words stays; of several with as many, the one with the highest coverage.
    Null and empty texts have no notice; repeated rows are each reported.
    """
    index = TemplateIndex(TEMPLATES if templates is None else templates)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for first, blob, bounds in blobs(batch.column("text").to_pylist()):
                hashes, starts, ends = words(blob)
                limits = np.searchsorted(starts, bounds)
                found = defaultdict(set)
                for doc, t, shift in index.candidates(hashes, limits):
                    name, wording, own = index.templates[t]
                    low = max(int(limits[doc]), shift - BAND)
                    high = min(int(limits[doc + 1]), shift + len(own) + 2 * BAND)
                    template, stretch = own.tolist(), hashes[low:high].tolist()
                    there = set(stretch)
                    if sum(w in there for w in template) < coverage * len(own):
                        continue  # too few of its words are there in any order
                    matched, a, b = align(template, stretch, shift - low + BAND // 4)
                    if matched >= coverage * len(own):
                        found[doc].add((-matched, -matched / len(own), low + a, low + b, name, wording))
                for doc, places in sorted(found.items()):
                    text, taken = blob[bounds[doc]:bounds[doc + 1] - 1], []
                    for minus, share, a, b, name, wording in sorted(places):
                        if all(b <= x or a >= y for x, y in taken):
                            taken.append((a, b))
                            span = [len(text[:x - bounds[doc]].decode("utf-8", "replace")) for x in (starts[a], ends[b - 1])]
                            rows.append((ids[first + doc], name, wording, -share, -minus, *span))
            types = (pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int32(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "license", "template", "coverage", "matched", "start", "end"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(search, FOUND))
