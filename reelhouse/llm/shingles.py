"""Sets of word shingles as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000  # of text hashed at once; takes some 50 times as much memory
_BASE = 0x9E3779B97F4A7C15 | 1
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A random number for each byte, the same for a letter A-Z and its lower-case form.
_VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, np.uint64))])
                 for b in (_BASE, pow(_BASE, -1, 2**64)))


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of concatenated texts, and the number of words before each text's start.

    A word's hash is its polynomial in the base, cut out of the sum over all bytes.
    """
    letter = ~_IS_SPACE[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[starts] = True
    first = letter.copy()
    first[1:] &= ~letter[:-1] | fresh[1:-1]
    last = letter.copy()
    last[:-1] &= ~letter[1:] | fresh[1:-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(max(CHUNK_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[data] * up[:len(data)])])
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)), np.searchsorted(begin, starts)


def shingle_sets(texts: pa.StringArray, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    Words are runs of characters other than ASCII white space; A-Z count as lower case.  A text with
    fewer words has one shingle of all of them; a null text or one without words has none.
    """
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset) if len(texts) else np.zeros(1, np.int32)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        words, starts = _word_hashes(data[offsets[at]:offsets[to]], offsets[at:to + 1].astype(np.int64) - offsets[at])
        count = max(0, len(words) - width + 1)
        runs = np.zeros(count, np.uint64)
        for i in range(width):
            runs = runs * np.uint64(_BASE) + words[i:i + count]
        runs = mix(runs)
        for i, j in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if j - i >= width:
                yield np.unique(runs[i:j - width + 1])
            elif j > i:
                whole = np.array([j - i], np.uint64)
                for k in range(i, j):
                    whole = whole * np.uint64(_BASE) + words[k:k + 1]
                yield mix(whole)
            else:
                yield np.zeros(0, np.uint64)
        at = to


def set_hash(tokens: np.ndarray) -> int:
    """A signed 64-bit name for a set of hashes."""
    return int(mix(np.array([np.add.reduce(mix(tokens + np.uint64(1))) + np.uint64(len(tokens))], np.uint64)).astype(np.int64)[0])


def parity_map(tokens: np.ndarray) -> bytes:
    """A small summary of a set: for each of at least ``2 * len(tokens)`` cells, whether an odd number of tokens falls into it."""
    cells = max(64, 1 << (2 * len(tokens) - 1).bit_length()) if len(tokens) else 64
    odd = np.bincount((tokens & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many tokens are in only one of two sets, by their parity maps: each changes one cell."""
    x, y = (np.frombuffer(m, np.uint64) for m in (a, b))
    while len(x) != len(y):  # two halves of a map, put together, are the map of half the cells
        if len(x) > len(y):
            x = x[:len(x) // 2] ^ x[len(x) // 2:]
        else:
            y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())
