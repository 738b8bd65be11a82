"""Words of UTF-8 texts as arrays: a hash, a start and an end for each.

A word is a run of ASCII letters, digits and all non-ASCII characters; ASCII
capitals count as small letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: What each byte counts as: 0 between words, else itself in lower case.
LETTERS = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower()], np.uint64)
BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time, and bytes of texts that share an array.
PIECE = 1 << 18
BLOB = 1 << 20

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b, np.uint64)]))
                        for b in (BASE, pow(BASE, -1, 1 << 64)))
    return _powers


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Each 64-bit value scrambled; another seed gives an independent scrambling."""
    x = x ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % (1 << 64))
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xD6E8FEB86659FD93)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of each word; offsets in bytes."""
    data = np.frombuffer(text, np.uint8)
    found = []
    at = 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and LETTERS[data[end]]:  # never cut a word
            end += 1
        letters = LETTERS[data[at:end]]
        edges = np.flatnonzero(np.diff(letters != 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        power, inverse = _powers_to(len(letters) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * power[:len(letters)])])
        found.append((mixed((sums[ends] - sums[starts]) * inverse[starts]), starts + at, ends + at))
        at = end
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def blobs(texts: list[bytes | None]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Texts joined into blobs of about BLOB bytes, a line break after each:
    (index of the first text, blob, start of each text and the end)."""
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        parts.append(text or b"")
        size += len(parts[-1]) + 1
        if size >= BLOB or i == len(texts) - 1:
            yield first, b"\n".join([*parts, b""]), np.cumsum([0, *(len(p) + 1 for p in parts)])
            first, parts, size = i + 1, [], 0
