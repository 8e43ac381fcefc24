"""64-bit names of the words of many texts at once, computed on their UTF-8 bytes with numpy.

Words are runs of bytes other than space and the controls tab to carriage return. A word's
name depends on its bytes only, so all tasks agree on names without sharing a dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    out = np.full(max(n, 1), base)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a string array into ranges of about `limit` bytes; a longer text has a range of its own."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64)
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, stop
        start, done = stop, int(ends[stop - 1])


def word_names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(name of every word, number of words of every text); null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    breaks = offsets[(offsets > 0) & (offsets < len(data))]
    first[1:] &= ~word[:-1]
    first[breaks] = word[breaks]
    last[:-1] &= ~word[1:]
    last[breaks - 1] = word[breaks - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    lengths = ends - starts
    own = np.zeros(len(data), np.int64)
    own[starts] = starts
    place = np.arange(len(data)) - np.maximum.accumulate(own)
    place[~word] = 0
    terms = np.where(word, (data.astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place], np.uint64(0))
    names = mix(np.add.reduceat(terms, starts) + lengths.astype(np.uint64))
    return names, np.searchsorted(starts, offsets[1:]) - np.searchsorted(starts, offsets[:-1])
