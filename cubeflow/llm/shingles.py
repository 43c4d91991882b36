"""Word shingles as 64-bit numbers, computed for a whole Arrow batch at once.

A word is a run of characters other than the six ASCII white-space characters.
Two shingles get the same number when their words are equal; different shingles
share one with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A multiplier per position in a word, a number per byte value, and a multiplier
# per position in a shingle, all drawn from a fixed seed so that every task and
# every run agree.
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POSITION_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

SLICE_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (the 64-bit Murmur finaliser)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about a megabyte; a longer text is a run of its own."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def word_numbers(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, a number for each of its words, A-Z taken as a-z; null has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    for first, last in _slices(offsets):
        begin, end = offsets[first], offsets[last]
        part = letters[begin:end]
        bounds = offsets[first : last + 1] - begin
        inside = ~_SPACE[part]
        starting = inside.copy()
        starting[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < len(part)]
        starting[heads] = inside[heads]
        starts = np.flatnonzero(starting)
        if len(starts):
            lengths = np.diff(starts, append=len(part))
            place = np.arange(starts[0], len(part)) - np.repeat(starts, lengths)
            powers = np.full(int(place.max()) + 1, _POSITION_BASE)
            powers[0] = 1
            powers = np.multiply.accumulate(powers)
            weighed = np.where(inside[starts[0] :], _BYTE_VALUES[_LOWER[part[starts[0] :]]], np.uint64(0)) * powers[place]
            numbers = mix(np.add.reduceat(weighed, starts - starts[0]))
        else:
            numbers = np.empty(0, np.uint64)
        yield from np.split(numbers, np.searchsorted(starts, bounds[1:-1]))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, ascending; of fewer words, all of them as one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        total = total + words[i : len(words) - size + 1 + i] * _PLACES[i % 64]
    return np.unique(mix(total))
