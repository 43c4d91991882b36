"""Byte-pair merges of many words at once, with the result of a tokenizer that merges them one by one."""

from __future__ import annotations

import json

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

NEVER = np.iinfo(np.int32).max


class Merges:
    """The merges of a tokenizer file whose vocabulary is over bytes."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary, ending = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.size = len(vocabulary)
        codes = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        order = np.argsort(codes)
        self.codes = np.append(codes[order], -1)
        self.ranks = np.append(order, NEVER)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        # What the first byte of a word or one inside it starts as, and its last one.
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        as_text = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        for character in map(chr, range(256)):
            for byte, symbol in zip(character.encode(), as_text(character)[0][0]):
                self.inner[byte], self.last[byte] = vocabulary[symbol], vocabulary[symbol + ending]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        code = left * self.size + right
        at = np.searchsorted(self.codes[:-1], code)
        return np.where(self.codes[at] == code, self.ranks[at], NEVER)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word after another, and how many each has.

        Words hold UTF-8 of characters up to U+00FF, none is empty. In each round every word
        merges its pair of lowest rank; of pairs that overlap, the first."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        length = np.array([len(word) for word in words])
        letters = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(length) - 1
        symbol, word = self.inner[letters], np.repeat(np.arange(len(words)), length)
        symbol[ends] = self.last[letters[ends]]
        # The rank of each symbol's pair with the next one; a word's last symbol has none.
        rank = np.full(len(symbol), NEVER, np.int64)
        rank[:-1] = self._ranks(symbol[:-1], symbol[1:])
        rank[ends] = NEVER
        finished = []
        while len(symbol):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            going = lowest < NEVER
            if not going.all():
                finished.append((word[~going], symbol[~going]))
                symbol, word, rank, lowest = symbol[going], word[going], rank[going], lowest[going]
                if not len(symbol):
                    break
            merge = rank == lowest
            merge[1:] &= ~merge[:-1]
            at = np.flatnonzero(merge)
            symbol[at] = self.merged[rank[at]]
            # The second symbol goes; whether it was its word's last one passes to the first.
            open_end = np.append(word[1:] == word[:-1], False)
            rank[at] = np.where(open_end[at + 1], 0, NEVER)
            kept = np.ones(len(symbol), bool)
            kept[at + 1] = False
            new = at - np.arange(len(at))
            symbol, word, rank = symbol[kept], word[kept], rank[kept]
            before = new[(new > 0)] - 1
            changed = np.concatenate([new[rank[new] < NEVER], before[word[before] == word[before + 1]]])
            rank[changed] = self._ranks(symbol[changed], symbol[changed + 1])
        owner, ids = (np.concatenate(part) for part in zip(*finished))
        order = np.argsort(owner, kind="stable")
        return ids[order].astype(np.uint32), np.bincount(owner, minlength=len(words))
