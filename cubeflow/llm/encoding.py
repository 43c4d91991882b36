"""Token ids of whole texts, with the ids of runs of characters seen before kept in memory."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cubeflow.llm.merges import Merges

# Tokenizers with byte-level or word-end vocabularies never join characters across
# a space that follows a word, so ids of " word" hold wherever it stands. Only a
# space inside or at the end of a longer run of white space depends on what is around.
_DEPENDS = re.compile(r" (?<=\s )(?:\s|$)")
# Nor do they join letters to other characters, but for apostrophes (as in "it's") and
# marks that change a letter. Words without either fall into runs that stand alone.
# These are kinds of UTF-8 bytes: letters are A-Z, a-z and those from U+00C0 to U+00FF.
# A byte that continues a character has the kind of a letter, as its first byte decides.
_LETTER, _OTHER, _SPACE, _NEWLINE, _ODD = range(5)
_KINDS = np.full(256, _ODD, np.uint8)
_KINDS[0x21:0x7F], _KINDS[0x80:0xC0], _KINDS[0xC3] = _OTHER, _LETTER, _LETTER
_KINDS[0x41:0x5B] = _KINDS[0x61:0x7B] = _LETTER
_KINDS[[0x20, 0x0A, 0x27]] = _SPACE, _NEWLINE, _ODD
# Runs of letters; also of the signs U+00D7 and U+00F7, which are not split further either.
_UNSPLIT = re.compile(b" ?[A-Za-z\x80-\xbf\xc3]+")
MEMO_RUNS = 500_000
#: Texts up to this many characters together are split and looked up at once.
GROUP_CHARS = 1 << 22


def _kinds(text: np.ndarray) -> np.ndarray:
    """The kind of each byte."""
    kinds = _KINDS[text]
    for lead, seconds in ((0xC2, b"\xa1\xbf"), (0xC3, b"\x97\xb7")):
        for second in seconds:
            at = np.flatnonzero((text[1:] == second) & (text[:-1] == lead))
            kinds[at] = kinds[at + 1] = _OTHER
    line = kinds == _NEWLINE
    kinds[1:][line[1:] & line[:-1]] = _ODD
    return kinds


class Encoder:
    """Encodes texts with a tokenizer file; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merges = Merges(path)
        self.lower = self._encode("A") == self._encode("a")
        self.spaced = self._encode(" a") != self._encode("a")
        self._forget()

    def _forget(self) -> None:
        # The number of each run seen so far, the ids of all runs, and how many each has.
        self.runs: dict[bytes, int] = {}
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _learn(self, runs: list[bytes]) -> None:
        """Remembers the ids of runs not seen before."""
        unsplit, others = [], []
        for run in runs:
            (unsplit if _UNSPLIT.fullmatch(run) else others).append(run)
        ids, lengths = self.merges.encode(unsplit)
        found = [np.frombuffer(self._encode(run.decode()), np.uint32) for run in others]
        self.runs.update(zip(unsplit + others, range(len(self.runs), len(self.runs) + len(runs))))
        self.ids = np.concatenate([self.ids, ids, *found])
        self.lengths = np.concatenate([self.lengths, lengths, np.array([len(f) for f in found], np.int64)])

    def _split(self, text: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The runs of texts that lie one after another, and how many come before each text."""
        kinds = _kinds(text)
        space, letter = kinds == _SPACE, kinds == _LETTER
        first = space.copy()
        first[starts] = True
        words = np.flatnonzero(first)
        plain = np.ones(len(words), bool)
        plain[np.searchsorted(words, np.flatnonzero(kinds == _ODD), side="right") - 1] = False
        plain = np.repeat(plain, np.diff(words, append=len(text)))
        # A space goes with the run after it.
        first[1:] |= (letter[1:] != letter[:-1]) & plain[1:] & ~space[:-1]
        if self.lower:
            capital = (text >= 0x41) & (text <= 0x5A)
            capital[1:] |= (text[1:] >= 0x80) & (text[1:] <= 0x9E) & (text[:-1] == 0xC3) & letter[1:]
            text = text + ((capital & plain).view(np.uint8) << 5)
        if not self.spaced:
            first[1:] |= space[:-1]
            first &= ~space
            starts = starts - np.searchsorted(np.flatnonzero(space), starts)
            text, first = text[~space], first[~space]
        offsets = np.append(np.flatnonzero(first), len(text))
        runs = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(text)])
        return runs, np.append(np.searchsorted(offsets, starts), len(runs))

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        """Each distinct run is looked up once, and what stands at each place is then
        gathered for all texts together."""
        whole = [text.strip(" ") in ("", "\n") or _DEPENDS.search(text) is not None for text in texts]
        data = [text.encode() for text, alone in zip(texts, whole) if not alone]
        stops = iter(())
        if data:
            starts = np.cumsum([0, *map(len, data[:-1])])
            runs, before = self._split(np.frombuffer(b"".join(data), np.uint8), starts)
            coded = runs.dictionary_encode()
            distinct = coded.dictionary.to_numpy(zero_copy_only=False)
            self._learn([run for run in distinct if run not in self.runs])
            place = np.array([self.runs[run] for run in distinct])[coded.indices.to_numpy()]
            length = self.lengths[place]
            ends = np.append(0, np.cumsum(length))
            shift = (np.cumsum(self.lengths) - self.lengths)[place] - ends[:-1]
            ids = self.ids[np.repeat(shift, length) + np.arange(ends[-1])].astype("<u4").tobytes()
            stops = iter((4 * ends[before]).tolist())
        start = next(stops, 0)
        for text, alone in zip(texts, whole):
            if alone:
                yield self._encode(text) if text else b""
            else:
                stop = next(stops)
                yield ids[start:stop]
                start = stop

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size > GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
                if len(self.runs) > MEMO_RUNS:
                    self._forget()
        yield from self._group(group)


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python process, so that tasks share what it remembers."""
    return Encoder(path)
