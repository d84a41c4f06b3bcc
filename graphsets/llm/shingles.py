"""Hashes of the words and word n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CHUNK = 1 << 20
#: ASCII white space separates words.
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits may be used."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _all_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers; those that ordinary chunks of text need are computed once."""
    most = 2 * _CHUNK
    return _all_powers(int(base), most)[:n] if n <= most else _all_powers.__wrapped__(int(base), n)


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The hashes of the byte strings ``data[start:stop]``.

    A string's hash is its bytes as a polynomial: a difference of running sums, shifted to power 0.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def find_words(data: np.ndarray, ends: np.ndarray, cut: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and stop in texts that lie end to end in ``data``.

    Words also end where a text does, and before the bytes that ``cut`` marks.
    """
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = edge[0] = True
    if cut is not None:
        edge[:-1] |= cut
    before = np.concatenate([[True], space[:-1]]) | edge[:-1]
    after = np.concatenate([space[1:], [True]]) | edge[1:]
    return np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of about a million bytes of texts at a time, and where each text ends in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + _CHUNK, "right")) - 1)
        yield data[at[first] : at[last]], at[first + 1 : last + 1] - at[first]
        first = last


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The 64-bit hashes of each text's words, in order; a null text has none."""
    for data, ends in text_chunks(texts):
        starts, stops = find_words(data, ends)
        yield from np.split(span_hashes(data, starts, stops), np.searchsorted(starts, ends[:-1]))


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """The hashes of all runs of ``n`` words, in order; a shorter text is one run of its words."""
    if not len(words):
        return words
    n = min(n, len(words))
    size = len(words) - n + 1
    total = np.full(size, n, np.uint64)
    for i in range(n):
        total = total * _BASE + words[i : i + size]
    return mix(total)
