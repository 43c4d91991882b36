"""Finds stretches of a text that repeat the same words over and over.

A run is a stretch of words that repeats every ``period`` words, at least three times
over, and that no neighbouring word extends. Texts are cut into blocks whose sizes are
powers of two. In every run some block has its next occurrence one period further on,
in the window beside it. A suffix array holds a block's occurrences side by side, and
a wavelet tree over it finds the first ones in that window. When a block occurs there
many times, its occurrences form a progression, and only two periods are possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeflow.llm.shingles import mix
from cubeflow.llm.tables import with_doc
from cubeflow.llm.wavelet import WaveletTree

REPEATS = 3
SHORTEST_RUN = 24
#: The smallest block. The shortest run holds one, and its next occurrence, from any start on.
BLOCK = 8
#: Texts are searched together up to this many words; a longer text is searched alone.
GROUP_WORDS = 1 << 18


class _Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


class RepeatIndex:
    """The words of some texts, one text after the other, ready to compare any two stretches of one text.

    ``ranks[k]`` numbers the stretches of 2**k words in alphabetical order: equal ones
    share a number, those of different texts never do."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray) -> None:
        self.n = len(words)
        self.text = np.repeat(np.arange(len(lengths)), lengths)
        self.end = np.repeat(np.cumsum(lengths), lengths)
        self.longest = int(lengths.max())
        here = np.arange(self.n)
        rank = _dense(self.text * (int(words.max()) + 1) + words)
        self.ranks = [np.append(rank, -1)]
        while 1 << (len(self.ranks) - 1) < self.longest:
            step = 1 << (len(self.ranks) - 1)
            inside = here + step < self.end
            after = np.where(inside, rank[np.minimum(here + step, self.n - 1)] + 1, 0)
            rank = _dense(rank * (self.n + 1) + after)
            self.ranks.append(np.append(rank, -1))
        self.suffixes = np.argsort(rank)
        self.occurrences = WaveletTree(self.suffixes)

    def alike_after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words are the same from ``i`` and from ``j`` > ``i`` on."""
        length = np.zeros_like(i)
        for k in reversed(range(len(self.ranks))):
            rank = self.ranks[k]
            length += (rank[i + length] == rank[np.minimum(j + length, self.n)]).astype(length.dtype) << k
        return length

    def alike_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words are the same up to ``i`` and up to ``j`` > ``i``, neither included."""
        length = np.zeros_like(i)
        for k in reversed(range(len(self.ranks))):
            rank, at = self.ranks[k], i - length - (1 << k)
            inside, at = at >= 0, np.maximum(at, 0)
            same = inside & (rank[at] == rank[np.minimum(at + j - i, self.n)])
            length += same.astype(length.dtype) << k
        return length

    def stretch(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around ``at`` that repeats every ``period`` words."""
        other = np.minimum(at + period, self.n)
        return at - self.alike_before(at, other), other + self.alike_after(at, other)

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and periods that may belong to a run; each run is among them with its smallest period."""
        places, periods = [], []

        def note(place: np.ndarray, period: np.ndarray, possible: np.ndarray) -> None:
            places.append(place[possible])
            periods.append(period[possible])

        level = BLOCK.bit_length() - 1
        while level < len(self.ranks) and REPEATS << level <= max(self.longest, SHORTEST_RUN):
            size = 1 << level
            rank = self.ranks[level][:-1]
            ends = np.cumsum(np.bincount(rank))
            block = np.arange(0, self.n, size)
            block = block[block + size <= self.end[block]]
            high = ends[rank[block]]
            low = np.where(rank[block] > 0, ends[rank[block] - 1], 0)
            again = high - low > 1
            block, low, high = block[again], low[again], high[again]
            next_from = lambda place: self.occurrences.successor(low, high, place)
            if size == BLOCK:
                near = next_from(block + 1)
                note(block, near - block, near < block + size)
            first = next_from(block + size)
            note(block, first - block, first < block + 2 * size)
            second = next_from(first + 1)
            many = second < block + 2 * size
            note(block, second - block, many)
            block, first, step = block[many], first[many], (second - first)[many]
            # The block and its occurrences each lie in a stretch with a short period of its own.
            # A longer period leads from the end (or start) of one stretch to that of the other.
            for here, there in zip(self.stretch(block, step), self.stretch(first, step)):
                note(block, there - here, there > here)
            level += 1
        return np.concatenate([np.empty(0, np.int64), *places]), np.concatenate([np.empty(0, np.int64), *periods])

    def runs(self) -> np.ndarray:
        """Text, start in that text, length and period of each run, in this order."""
        place, period = self.candidates()
        start, end = self.stretch(place, period)
        length = end - start
        kept = length >= np.maximum(SHORTEST_RUN, REPEATS * period)
        start, length, period = start[kept], length[kept], period[kept]
        order = np.lexsort((period, length, start))
        found = np.stack([self.text[start], start, length, period], axis=1)[order]
        # Multiples of a run's period give the same stretch; the smallest comes first.
        fresh = np.ones(len(found), bool)
        fresh[1:] = (found[1:, 1:3] != found[:-1, 1:3]).any(axis=1)
        found = found[fresh]
        first_word = np.searchsorted(self.text, found[:, 0])
        found[:, 1] -= first_word
        return found


def _may_repeat(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each text holds some block of words twice; without one it has no run."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    end = np.repeat(np.cumsum(lengths), lengths)
    window = mix(words.astype(np.uint64) + np.uint64(1))
    for factor, step in zip((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9), (1, 2, 4)):
        window = window[:-step] * np.uint64(factor) + window[step:]
    whole = np.flatnonzero(np.arange(len(window)) + BLOCK <= end[: len(window)])
    window = mix(window[whole]) + mix(text[whole].astype(np.uint64))
    order = np.argsort(window)
    twice = window[order[1:]] == window[order[:-1]]
    result = np.zeros(len(lengths), bool)
    result[text[whole[order[1:][twice]]]] = True
    return result


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, given as its words, the rows (start, length, period) of its runs by start, then period."""
    found = [np.empty((0, 3), np.int64)] * len(texts)
    lengths = np.array([len(words) for words in texts], np.int64)
    long_enough = np.flatnonzero(lengths >= SHORTEST_RUN)
    if not len(long_enough):
        return found
    lengths = lengths[long_enough]
    numbers = _Numbers()
    words = np.fromiter((numbers[w] for i in long_enough for w in texts[i]), np.int64, lengths.sum())
    repeats = _may_repeat(words, lengths)
    if repeats.any():
        runs = RepeatIndex(words[np.repeat(repeats, lengths)], lengths[repeats]).runs()
        runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
        at = long_enough[repeats]
        for i, own in zip(at, np.split(runs[:, 1:], np.searchsorted(runs[:, 0], np.arange(1, len(at))))):
            found[i] = own
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, with only the first period of each run left."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for text in texts:
        words = (text.as_py() or b"").split()
        if group and size + len(words) > GROUP_WORDS:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def mark_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` (as struct ``doc``) with its runs.

    ``n_words`` counts its words, which only the six ASCII white-space characters
    separate. ``runs`` lists start (a word's number, from 0), length and period of each
    run by start, then period. ``collapsed`` is the text with one space between words
    and only the first period of each run. A null, empty or blank text has no words, no runs and an
    empty ``collapsed``. Equal rows get equal results. A text is searched whole, in
    memory that grows with its length alone.
    """
    run = "struct<start:bigint,length:bigint,period:bigint>"
    schema = with_doc(docs, f"n_words long, runs array<{run}>, collapsed string")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _groups(batch.column("text")):
                found = find_runs(texts)
                rows = np.concatenate(found)
                fields = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                columns = [
                    batch.column("doc").slice(at, len(texts)),
                    pa.array([len(words) for words in texts], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), fields),
                    pa.array([collapse(words, runs) for words, runs in zip(texts, found)], pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "n_words", "runs", "collapsed"])
                at += len(texts)

    texts = docs.select(F.struct("*").alias("doc"), F.col(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(mark, schema)
