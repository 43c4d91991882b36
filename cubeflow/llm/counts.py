"""Counts the tokens of texts under a unigram vocabulary without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. Dynamic programming
over the ends of the pieces carries the best score and its number of pieces. As in the
tokenizer, a path must score higher to replace one found before it, and paths are met
in the order of their last piece's start: of equal scores, the longest last piece wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cubeflow.llm.tables import with_doc

SPACE = "▁"
#: How far below the lowest piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
MEMO_WORDS = 1_000_000
_CHUNKS = re.compile(" *[^ ]+| +")


class Vocabulary:
    """The pieces and scores of a sentencepiece file, taken as a unigram model.

    A character that no piece covers counts as many tokens as it has UTF-8 bytes."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        pieces = {model.id_to_piece(i): model.get_score(i) for i in range(len(model)) if not special(i)}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece reaches from one word into the next, so words cannot be counted alone")
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.memo: dict[str, int] = {}

    def pieces_in(self, word: str) -> int:
        """The number of pieces on the best path through ``word``."""
        lowest = float("-inf")
        score, count = [0.0] + [lowest] * len(word), [0] * (len(word) + 1)
        done = 0

        def unknown_until(end: int) -> None:
            # An unknown character is the shortest last piece, so it comes after all matches.
            for i in range(done, end):
                if word[i] not in self.single and score[i] + self.unknown > score[i + 1]:
                    score[i + 1], count[i + 1] = score[i] + self.unknown, count[i] + len(word[i].encode("utf-8", "replace"))

        for last, (length, value) in self.automaton.iter(word):
            if last > done:
                unknown_until(last)
                done = last
            start = last + 1 - length
            if score[start] + value > score[last + 1]:
                score[last + 1], count[last + 1] = score[start] + value, count[start] + 1
        unknown_until(len(word))
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of a whole text; an empty one has none."""
        if not text:
            return 0
        memo = self.memo
        words = [" " + w for w in text.split(" ")] if "  " not in text and text[0] != " " != text[-1] else _CHUNKS.findall(" " + text)
        if len(memo) > MEMO_WORDS:
            memo.clear()
        for word in words:
            if word not in memo:
                memo[word] = self.pieces_in(word.replace(" ", SPACE))
        return sum(map(memo.__getitem__, words))


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def count_tokens(docs: DataFrame, model: str, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` (as struct ``doc``) with ``n_tokens`` of its whole text under the
    sentencepiece file ``model``. A null or empty text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = vocabulary(model).count
        for batch in batches:
            counts = [count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(counts, pa.int64())], ["doc", "n_tokens"])

    return docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text")).mapInArrow(run, with_doc(docs, "n_tokens long"))
