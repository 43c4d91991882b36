"""Turn captured tables back into the files a stream would read.

The captured feed is split by the offsets log into one Parquet file per
logged batch (empty batches get an empty file), with rising modification
times, so a file stream with one file per trigger replays the same batches
with the same ids.  Landing files are written back as CSV files.
"""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cubeflow.operators.batches import assign_batches
from cubeflow.plans.feed import read_feed, read_progress

MESSAGE_ARROW = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
    ]
)


def write_feed_batches(spark, source_dir: str, folder: str, distinct: bool = False) -> list[int]:
    """One file per batch id; returns the batch ids in file order.  With
    ``distinct`` each offset is written once, as a broker delivers it."""
    feed = read_feed(spark, source_dir)
    if distinct:
        feed = feed.dropDuplicates(["topic", "partition", "offset"])
    progress = read_progress(spark, source_dir)
    with_batch = assign_batches(feed, progress)
    pdf = with_batch.toPandas()
    ids = sorted(set(progress.select("batch_id").distinct().toPandas()["batch_id"]) | set(pdf["batch_id"]))
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 3600
    for i, b in enumerate(range(min(ids), max(ids) + 1)):
        part = pdf[pdf["batch_id"] == b].drop(columns=["batch_id"])
        table = pa.Table.from_pandas(part, schema=MESSAGE_ARROW, preserve_index=False)
        path = os.path.join(folder, f"batch-{b:06d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + 10 * i, base + 10 * i))
    return list(range(min(ids), max(ids) + 1))


def strip_prefix(df, column: str, folder: str):
    prefix = "file:" + os.path.abspath(folder).rstrip("/") + "/"
    return df.withColumn(column, F.regexp_replace(F.col(column), "^" + prefix.replace(".", "\\."), ""))
