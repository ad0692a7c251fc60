"""Text columns as byte arrays inside Arrow tasks: slices, words and word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Tab, line feed, vertical tab, form feed, carriage return and space end a word.
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_RANDOM = np.random.default_rng(20_240_229)
_BASE = 0x9E3779B97F4A7C15
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z hash as a-z


class Slice(NamedTuple):
    """Consecutive rows of a batch: their first row, the bytes, and each text's bounds."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def texts(self) -> Iterator[tuple[int, bytes]]:
        raw = self.data.tobytes()
        for i in range(len(self.bounds) - 1):
            yield self.first + i, raw[self.bounds[i]:self.bounds[i + 1]]


def text_slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[Slice]:
    """Cut a text column into runs of rows of about ``limit`` bytes (one row at least).

    NULL reads as an empty text. Work arrays of a task then stay a small multiple of
    ``limit`` or of its longest text, however many rows Spark sends at once.
    """
    binary = column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    if not len(binary):
        return
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(binary):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(binary))
        yield Slice(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that equal inputs agree and others spread evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        inverse = pow(_BASE, -1, 2**64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def word_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z in lower case, and where each text's words begin.

    A word is a run of bytes without blanks. The second array has one bound more than
    there are texts.
    """
    data, bounds = part.data, part.bounds
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~BLANKS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (cut[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, bounds)


def shingle_hashes(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs begin.

    A text of fewer words, but not none, has one run: all its words.
    """
    words, firsts = word_hashes(part)
    counts = np.diff(firsts)
    ends = np.repeat(firsts[1:], counts)
    place = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        factor = np.uint64(pow(_BASE, 2 * k + 1, 2**64))
        here = words[k:] * factor
        here[place[k:] >= ends[:len(here)]] = 0
        total[:len(here)] += here
    begins = np.repeat(firsts[:-1], counts)
    full = (place + size <= ends) | ((place == begins) & (ends - begins < size))
    kept = np.concatenate(([0], np.cumsum(full)))
    return mix(total[full]), kept[firsts]
