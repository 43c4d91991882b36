"""Range asymmetric numeral system (rANS) over many interleaved lanes.

One static frequency table serves all blocks. In a block, lane ``i`` codes every
``LANES``-th id from the ``i``-th on. Checkpoints hold the lanes' states every
``CHECKPOINT_STEPS`` steps, so a reader can start there.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE_BITS = 20
LANES = 512
CHECKPOINT_STEPS = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_HEAD = struct.Struct("<IIII")


class Frequencies:
    """Shares of 2**20 for the ids that occur; each gets at least one."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(ids)
        self.ids, counts = ids[order].astype(np.uint32), counts[order].astype(np.float64)
        total = 1 << SCALE_BITS
        if len(ids) > total // 2:
            raise ValueError(f"{len(ids)} distinct ids do not fit a table of {total} shares")
        shares = np.zeros(0, np.int64)
        if len(ids):
            shares = 1 + np.floor(counts / counts.sum() * (total - len(ids))).astype(np.int64)
            shares[np.argmax(shares)] += total - shares.sum()
        self.shares = shares.astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(shares)[:-1]]).astype(np.uint64) if len(ids) else self.shares
        # Where each id stands in the table, for ids up to the largest.
        self.place = np.zeros(int(self.ids[-1]) + 1 if len(ids) else 0, np.uint32)
        self.place[self.ids] = np.arange(len(ids))
        self.symbol_at = np.repeat(np.arange(len(ids), dtype=np.uint32), shares)


def encode(ids: np.ndarray, table: Frequencies) -> bytes:
    """A block: head, checkpoints, words; the head holds a checksum of all that follows it."""
    symbols = table.place[ids]
    shares, starts = table.shares[symbols], table.starts[symbols]
    limits, rest = shares << np.uint64(63 - SCALE_BITS), np.uint64(1 << SCALE_BITS) - shares
    steps = -(-len(ids) // LANES)
    states = np.full(LANES, _LOW)
    words: list[np.ndarray] = []
    emitted, checkpoints = 0, []
    for step in range(steps - 1, -1, -1):
        part = slice(step * LANES, min((step + 1) * LANES, len(ids)))
        state = states[: part.stop - part.start]
        full = state >= limits[part]
        if full.any():
            words.append(state[full].astype(np.uint32))
            emitted += len(words[-1])
            state = np.where(full, state >> _WORD, state)
        # The quotient by the share moves up by the scale; the remainder stays.
        states[: len(state)] = state + state // shares[part] * rest[part] + starts[part]
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append(struct.pack("<I", emitted) + states.astype("<u8").tobytes())
    body = b"".join(reversed(checkpoints)) + np.concatenate([*words[::-1], np.empty(0, np.uint32)]).astype("<u4").tobytes()
    return _HEAD.pack(len(ids), len(checkpoints), emitted, zlib.crc32(body)) + body


def decode(block: bytes, table: Frequencies, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a block, or those from checkpoint ``first`` up to checkpoint ``last``."""
    count, checkpoints, emitted, checksum = _HEAD.unpack_from(block)
    if zlib.crc32(memoryview(block)[_HEAD.size :]) != checksum:
        raise ValueError("a block of token ids does not match its checksum")
    size = 4 + 8 * LANES
    words = np.frombuffer(block, "<u4", emitted, _HEAD.size + checkpoints * size).astype(np.uint64)
    end = count if last is None or last >= checkpoints else last * CHECKPOINT_STEPS * LANES
    begin = min(first * CHECKPOINT_STEPS * LANES, end)
    out = np.empty(end - begin, np.uint32)
    if not len(out):
        return out
    at = _HEAD.size + first * size
    place = emitted - struct.unpack_from("<I", block, at)[0]
    states = np.frombuffer(block, "<u8", LANES, at + 4).astype(np.uint64)
    for done in range(0, len(out), LANES):
        state = states[: min(LANES, len(out) - done)]
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        symbol = table.symbol_at[slot]
        out[done : done + len(state)] = symbol
        state = table.shares[symbol] * (state >> _SCALE) + slot - table.starts[symbol]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _WORD) | words[place : place + len(low)]
        place += len(low)
        states[: len(state)] = state
    return table.ids[out]
