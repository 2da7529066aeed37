"""Hashed words and word shingles of many texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z in lower case.  Python's byte strings follow exactly these rules, so
texts are handled as UTF-8 bytes and hashed with numpy, whole batches at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 5
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: list[str | bytes | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive lower-cased texts of about ``limit`` bytes together, each with its first position."""
    first, size, part = 0, 0, []
    for k, text in enumerate(texts):
        data = (text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")).lower()
        if part and size + len(data) > limit:
            yield first, part
            first, size, part = k, 0, []
        part.append(data)
        size += len(data)
    if part:
        yield first, part


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where each text's words begin (one entry more than texts)."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    power, inverse = _power_tables(len(data) + 1)
    edges = np.flatnonzero(np.diff(_SPACE[data].view(np.int8))) + 1
    starts, ends = edges[0::2], edges[1::2]
    total = np.cumsum(_BYTE_CODES[data] * power[: len(data)], dtype=np.uint64)
    words = mix((total[ends - 1] - total[starts - 1]) * inverse[starts])
    limits = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return words, np.searchsorted(starts, limits)


def hash_stretches(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the word sequence from each start up to its end; stretches may overlap."""
    power, inverse = _power_tables(len(words) + 1)
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * power[: len(words)], dtype=np.uint64)])
    return mix((total[ends] - total[starts]) * inverse[starts])


def hash_shingles(words: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``width``-word shingles, repeats included, and where each text's begin.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    where = np.concatenate([[0], np.cumsum(sizes)])
    if not len(words):
        return np.zeros(0, dtype=np.uint64), where
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    rolled = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        rolled = rolled * _BASE + padded[k : k + len(words)]
    keep = np.ones(len(words), dtype=bool)
    for k in range(1, width):
        tails = offsets[1:][counts >= k] - k
        keep[tails] = False
    short = np.flatnonzero((counts > 0) & (counts < width))
    for d in short:
        value = np.uint64(counts[d])
        with np.errstate(over="ignore"):
            for word in words[offsets[d] : offsets[d + 1]]:
                value = value * _BASE_INVERSE + word
        rolled[offsets[d]] = value
    keep[offsets[:-1][short]] = True
    return mix(rolled[keep]), where


def shingle_sets(texts: list[str | None], width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, part in chunks(texts):
        values, where = hash_shingles(*hash_words(part), width)
        for k in range(len(part)):
            own = np.sort(values[where[k] : where[k + 1]])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own
