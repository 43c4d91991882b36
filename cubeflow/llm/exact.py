"""Exact duplicates by Grace hashing: equal texts meet in buckets small enough for memory.

Each task first groups the equal texts it reads itself, so a text that fills a
third of a table leaves every task only once. These first copies are shuffled by
hash. A task whose share does not fit its memory splits it into spill files by
further digits of the hash, again and again, until each bucket fits an
open-addressing table, which compares complete texts.
"""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeflow.llm.tables import carried, row_numbers, stored, with_doc

MEMORY_BYTES = 128 << 20
FAN_OUT = 16
_WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_HEAD = struct.Struct("<q32sq")

Record = tuple[int, bytes, bytes]  # row number, SHA-256, content


class ContentTable:
    """Open addressing with linear probing; equal hashes are settled by comparing contents."""

    def __init__(self) -> None:
        self.slots: list[int] = [-1] * 1024
        self.entries: list[tuple[bytes, bytes]] = []
        self.content_bytes = 0

    def entry(self, digest: bytes, content: bytes) -> int:
        """The number of the entry that holds ``content``, which is added if it is new."""
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "little") & mask
        while (found := self.slots[at]) >= 0:
            known, text = self.entries[found]
            if known == digest and text == content:
                return found
            at = (at + 1) & mask
        self.slots[at] = len(self.entries)
        self.entries.append((digest, content))
        self.content_bytes += len(content) + 100
        if 2 * len(self.entries) > len(self.slots):
            self._grow()
        return len(self.entries) - 1

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for number, (digest, _) in enumerate(self.entries):
            at = int.from_bytes(digest[-8:], "little") & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = number


def content_of(text: bytes | None) -> bytes:
    """The text without white space; null is empty."""
    return (text or b"").translate(None, _WHITE_SPACE)


def _read(path: Path) -> Iterator[Record]:
    with path.open("rb") as file:
        while head := file.read(_HEAD.size):
            row, digest, length = _HEAD.unpack(head)
            yield row, digest, file.read(length)


def equal_groups(records: Iterable[Record], memory: int = MEMORY_BYTES, depth: int = 0) -> Iterator[tuple[int, int]]:
    """For each record its row number and the smallest row number with the same content."""
    table, members, records = ContentTable(), [], iter(records)
    for row, digest, content in records:
        members.append((row, table.entry(digest, content)))
        if table.content_bytes > memory and len(table.entries) > 1 and depth < 64:
            break
    else:
        smallest: dict[int, int] = {}
        for row, entry in members:
            smallest[entry] = min(row, smallest.get(entry, row))
        yield from ((row, smallest[entry]) for row, entry in members)
        return
    with tempfile.TemporaryDirectory(prefix="equal-texts-") as folder:
        paths = [Path(folder, str(i)) for i in range(FAN_OUT)]
        files = [path.open("wb") for path in paths]
        seen = ((row, *table.entries[entry]) for row, entry in members)
        for row, digest, content in chain(seen, records):
            digit = digest[depth // 2] >> 4 * (depth % 2) & 15
            files[digit].write(_HEAD.pack(row, digest, len(content)) + content)
        for file in files:
            file.close()
        del table, members, seen
        for path in paths:
            yield from equal_groups(_read(path), memory, depth + 1)
            path.unlink()


def _group_within_task(memory: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, firsts = ContentTable(), []
        for batch, rows in row_numbers(batches):
            texts = batch.column("text")
            groups, digests = [], []
            for row, text in zip(rows, texts.cast(pa.large_binary())):
                content = content_of(text.as_py())
                digest = hashlib.sha256(content).digest()
                if table.content_bytes > memory:
                    table, firsts = ContentTable(), []
                entry = table.entry(digest, content)
                if entry == len(firsts):
                    firsts.append(row)
                groups.append(firsts[entry])
                digests.append(digest.hex())
            lengths = pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(rows, pa.int64()), pa.array(groups, pa.int64()), lengths, pa.array(digests, pa.string())],
                ["doc", "row", "first", "length", "digest"],
            )

    return run


def _group_across_tasks(memory: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[Record]:
            for batch in batches:
                for row, digest, text in zip(*(c.to_pylist() for c in batch.columns)):
                    yield row, bytes.fromhex(digest), content_of(text)

        out: list[tuple[int, int]] = []
        for pair in equal_groups(records(), memory):
            out.append(pair)
            if len(out) == 50_000:
                yield _pairs(out)
                out = []
        yield _pairs(out)

    return run


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    first, group = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(group, pa.int64())], ["first", "group"])


def mark_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", memory: int = MEMORY_BYTES, columns: Sequence[str] | None = None
) -> DataFrame:
    """Every row of ``docs`` (its ``columns`` as struct ``doc``) with what its group of equal texts decides.

    Texts are equal when they are identical without white space. Null and empty
    texts form one group. Of equal texts, the one with the most characters stays,
    then the one with the smallest id (a null id comes last), then the first read:
    of repeated rows exactly one stays. Columns: ``doc``, ``row``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``.
    """
    marked = stored(
        docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text")).mapInArrow(
            _group_within_task(memory), with_doc(docs, "row long, first long, length long, digest string")
        ),
        "exact-duplicates",
    )
    firsts = marked.where("row = first").select("first", "digest", F.col(f"doc.`{text_column}`").cast("binary").alias("text"))
    groups = firsts.repartition("digest").mapInArrow(_group_across_tasks(memory), "first long, group long")
    rows = marked.select("row", "first", "length", F.col(f"doc.`{id_column}`").alias("id")).join(groups, "first")
    best = F.min(F.struct(-F.col("length"), F.col("id").isNull(), "id", "row"))
    chosen = rows.groupBy("group").agg(best.alias("best"), F.count("*").alias("group_size"))
    decided = rows.select("row", "group").join(chosen, "group").select(
        "row", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept")
    )
    return marked.select(carried(docs, columns), "row", F.col("digest").alias("text_sha256")).join(decided, "row")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", memory: int = MEMORY_BYTES) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in :func:`mark_exact_duplicates`."""
    return mark_exact_duplicates(docs, id_column, text_column, memory).where("kept").select("doc.*")
