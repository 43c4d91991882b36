"""A store of token ids: compressed blocks that any number of tasks read side by side.

The store is a folder with two Parquet tables. ``blocks`` has a folder for each
range of document ids, and a row for each block of whole documents: how many token ids
come before it in the folder, the documents' ids and lengths in order, and their token
ids coded as in :mod:`cubeflow.llm.rans`.
``frequencies`` has the count of each token id, which all blocks share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeflow.llm import rans
from cubeflow.llm.encoding import encoder
from cubeflow.llm.tables import stored

BLOCK_TOKENS = 256 * 1024
_BLOCKS = "part long, first long, doc_ids array<long>, lengths array<long>, payload binary"


def _tokenize(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path).encode, np.array([end_id], "<u4").tobytes()
        first, doc_ids, texts, size, part = 0, [], [], 0, 0

        def block() -> pa.RecordBatch:
            columns = [[part], [first], [doc_ids], [[len(t) // 4 for t in texts]], [b"".join(texts)]]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "first", "doc_ids", "lengths", "payload"])

        for batch in batches:
            texts_of = (text.as_py() or "" for text in batch.column(2))
            for part, doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), encode(texts_of)):
                ids += end
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids)
                if size >= 4 * BLOCK_TOKENS:
                    yield block()
                    first, doc_ids, texts, size = first + size // 4, [], [], 0
        if texts:
            yield block()

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for payload in batch.column(0):
            counts = np.bincount(np.frombuffer(payload.as_buffer(), "<u4"))
            if len(counts) > len(total):
                counts, total = total, counts
            total[: len(counts)] += counts
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "count"])


def _recode(table: rans.Frequencies):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payload = [rans.encode(np.frombuffer(p.as_buffer(), "<u4"), table) for p in batch.column("payload")]
            yield batch.set_column(batch.schema.get_field_index("payload"), "payload", pa.array(payload, pa.binary()))

    return run


def _frequencies(spark: SparkSession, path: str) -> rans.Frequencies:
    # One row for each entry of the tokenizer's vocabulary at most.
    rows = spark.read.schema("id long, count long").parquet(f"{path}/frequencies").toPandas()
    return rans.Frequencies(rows["id"].to_numpy(), rows["count"].to_numpy())


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes every text with the file ``tokenizer``, adds ``end_id``, and stores the ids in
    ascending order of ``id_column`` (null ids first; equal ids in order of their texts).
    A null text counts as empty."""
    spark = docs.sparkSession
    order = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    order = order.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    plain = order.select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "text").mapInArrow(_tokenize(tokenizer, end_id), _BLOCKS)
    plain = stored(plain, "plain-token-ids")
    counts = plain.select("payload").mapInArrow(_count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    counts.coalesce(1).write.parquet(f"{path}/frequencies")
    plain.mapInArrow(_recode(_frequencies(spark, path)), _BLOCKS).write.partitionBy("part").parquet(f"{path}/blocks")


def _decode(table: rans.Frequencies):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, doc_ids, lengths, payload in zip(*batch.columns):
                ids = rans.decode(payload.as_py(), table).astype("<u4")
                ends = np.cumsum(lengths.values.to_numpy())
                starts = ends - lengths.values.to_numpy()
                texts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(starts + before.as_py()), pa.array(texts, pa.binary())], ["doc_id", "start", "ids"])

    return run


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a store: ``doc_id``; ``start``, the token ids of all documents before
    it; ``ids``, its own as little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Two numbers for each folder of the store, as many as the write had tasks.
    offsets = F.broadcast(parts.select("part", before.alias("before")))
    located = blocks.join(offsets, "part").select((F.col("before") + F.col("first")).alias("before"), "doc_ids", "lengths", "payload")
    return located.mapInArrow(_decode(_frequencies(spark, path)), "doc_id long, start long, ids binary")
