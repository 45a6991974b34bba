"""Hashes of the words of many texts at once.

The operators that learn or compare by words read Arrow batches. Here the UTF-8 bytes of a run of
texts are hashed together with a few NumPy passes, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# A word is a run of ASCII letters and digits and of the bytes of non-ASCII characters.
WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown to the longest run seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Words:
    """Word hashes of a run of texts; text i has the words ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    stems: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_runs(column: pa.Array | pa.ChunkedArray, target_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of whole texts of about ``target_bytes``.

    Yields (index of the first text, bytes of the run, offsets of its texts). A text longer than
    the target is a run of its own. NULL counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + target_bytes, side="right")) - 1)
        yield first, raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def hash_words(first: int, data: np.ndarray, offsets: np.ndarray, stem_bytes: int = 5) -> Words:
    """Hashes of every word of a run, and of each word's first ``stem_bytes`` bytes."""
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.uint64)
        return Words(first, none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = WORD_BYTE[data]
    begins = np.zeros(n + 1, dtype=bool)
    begins[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | begins[:n]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | begins[1:])) + 1
    up, down = _POWERS.upto(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    stems = mix((total[np.minimum(ends, starts + stem_bytes)] - total[starts]) * down[starts])
    return Words(first, hashes, stems, np.searchsorted(starts, offsets))


def words_of(column: pa.Array, target_bytes: int = 1 << 18) -> Iterator[Words]:
    for first, data, offsets in text_runs(column, target_bytes):
        yield hash_words(first, data, offsets)


def within(bounds: np.ndarray, width: int) -> np.ndarray:
    """Start positions whose next ``width`` words all lie in the same text."""
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return np.flatnonzero(text_of[:len(text_of) - width + 1] == text_of[width - 1:])
