"""Packs token ids into training sequences by minimum bin slack.

Documents are cut into pieces of the sequence length, which leaves one shorter
piece each. How many pieces there are of each length is all that planning needs:
a table of at most as many rows as a sequence has tokens. For one sequence at a
time, subset sums over the lengths left, held as bits of one number, find the
pieces that fill it best. The same choice repeats while pieces last, so the plan
stays small however many documents there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeflow.llm.encoding import encoder
from cubeflow.llm.tables import stored

_PIECES = "part long, place long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length, one of the longest among them, fill ``capacity`` best.

    Long pieces are hard to place, so none may wait until the short ones are gone."""
    largest = max(counts)
    capacity -= largest
    sums, steps = 1, []
    within = (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length] - (length == largest), capacity // length)):
            steps.append((length, sums))
            sums |= sums << length & within
            if sums >> capacity or sums == steps[-1][1]:
                break
        if sums >> capacity:
            break
    total, chosen = sums.bit_length() - 1, {largest: 1}
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """The plan for all pieces: rows of length, first rank among the pieces of that length,
    pieces a sequence, first sequence, and offset in the sequence."""
    left, used, sequence, plan = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        chosen = best_fill(left, capacity)
        times, offset = min(left[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            plan.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _cut(path: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path).encode, np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(texts)):
                ids += end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start : start + 4 * capacity]
                    length = len(piece) // 4
                    rows.append((part, seen[length], doc_id, start // 4, length, zlib.crc32(piece), len(ids) // 4))
                    seen[length] += 1
            if rows:
                names = ["part", "place", "doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return run


def _place(plan: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, each, sequence, offset = plan[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            turn, slot = np.divmod(rank - first, each)
            batch = batch.drop_columns(["rank"])
            yield batch.append_column("sequence_id", pa.array(sequence + turn)).append_column("offset", pa.array(offset + slot * length))

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Where each piece of each document goes: ``doc_id``, ``start`` and ``length`` say which of the
    document's token ids it holds (the last is ``end_id``), ``sequence_id`` and ``offset`` where
    they lie, ``ids_crc32`` what they are, ``doc_tokens`` how many the document has.

    A null or empty text is a document of ``end_id`` alone. Rows with equal ids are
    documents of their own. An empty table gives no sequences.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = stored(texts.mapInArrow(_cut(tokenizer, end_id, capacity), _PIECES), "token-pieces")
    by_part = pieces.groupBy("length", "part").count()
    counts = {r["length"]: r["count"] for r in by_part.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = by_part.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["length", "part"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("place") + F.col("before")).alias("rank")
    )
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ranked.mapInArrow(_place(plan_sequences(counts, capacity)), schema)
