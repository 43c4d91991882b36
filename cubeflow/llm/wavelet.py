"""Successor queries over ranges of an array, for many ranges at once."""

from __future__ import annotations

import numpy as np

#: Stands for a missing number, and is above all others.
NONE = 1 << 62

class WaveletTree:
    """The numbers 0 to ``n`` - 1 in any order, split by one bit a level from the highest.

    A level keeps only how many of the numbers before each place have a 0 there, which
    leads a range of places to its two halves a level below."""

    def __init__(self, values: np.ndarray) -> None:
        self.n = len(values)
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(self.n.bit_length())):
            ones = (values >> bit & 1).astype(bool)
            zeros_before = np.zeros(self.n + 1, np.int32)
            np.cumsum(~ones, out=zeros_before[1:])
            self.levels.append((bit, zeros_before))
            values = np.concatenate([values[~ones], values[ones]])

    def _below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers at the places ``low`` to ``high`` are under ``bound``."""
        count = np.zeros_like(low)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = (bound >> bit & 1).astype(bool)
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The least number of at least ``bound`` at the places ``low`` to ``high``; :data:`NONE` if there is none."""
        rank = self._below(low, high, np.minimum(bound, self.n))
        found = rank < high - low
        low, high, rank = low[found], high[found], rank[found]
        value = np.zeros_like(rank)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
            value |= one.astype(value.dtype) << bit
        result = np.full(len(found), NONE)
        result[found] = value
        return result
