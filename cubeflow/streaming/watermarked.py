"""The payment cube over a stream that leaves out trips far behind the latest pickup seen.

A micro-batch compares its trips with the latest pickup of the batches before it and
writes ordinary cube partials. All that is carried from batch to batch is that one time.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cubeflow.functions.timeparse import MICROS, parse_instant
from cubeflow.operators import cubes
from cubeflow.operators.cubes import CELL_TIME
from cubeflow.operators.records import RECORD_COLUMNS, parse_feed, valid_trips
from cubeflow.presets import PAYMENT_CUBE, PICKUP_TS
from cubeflow.sinks.tables import current_version, point_to, write_batch_partition

DELAY_MICROS = MICROS["hour"]
NOTHING_SEEN = {"batch": -1, "before": None, "latest": None}


def _seen(spark: SparkSession, path: str) -> dict:
    """The last batch that counts, and the latest pickup (epoch microseconds) before and after it."""
    text = current_version(spark, path)
    return json.loads(text) if text else NOTHING_SEEN


def add_batch(messages: DataFrame, batch_id: int, path: str, delay_micros: int = DELAY_MICROS) -> None:
    """Writes the cells of one batch of topic records; running it again changes nothing."""
    spark = messages.sparkSession
    seen = _seen(spark, path)
    before = seen["before"] if seen["batch"] == batch_id else seen["latest"]
    trips = valid_trips(parse_feed(messages.select(*RECORD_COLUMNS))).withColumn(PICKUP_TS, parse_instant("tpep_pickup_datetime"))
    parts = cubes.partials(trips, PAYMENT_CUBE).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
    try:
        latest = parts.agg(F.max(F.unix_micros(CELL_TIME))).first()[0]
        kept = parts if before is None else parts.where(F.unix_micros(CELL_TIME) >= before - delay_micros)
        write_batch_partition(kept, f"{path}/cells", ["batch_id"])
    finally:
        parts.unpersist()
    latest = max((t for t in (before, latest) if t is not None), default=None)
    point_to(spark, path, json.dumps({"batch": batch_id, "before": before, "latest": latest}))


def start_watermarked_cube(
    messages: DataFrame, path: str, checkpoint: str, available_now: bool = False, trigger: str = "5 seconds",
    delay_micros: int = DELAY_MICROS,
) -> StreamingQuery:
    """Keeps the cube under ``path`` from a stream that gives each topic record once."""
    write = lambda batch, batch_id: add_batch(batch, batch_id, path, delay_micros)
    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_watermarked_cube(spark: SparkSession, path: str) -> DataFrame:
    """The cumulative cube over all batches that count, with its ``trips``."""
    parts = spark.read.parquet(f"{path}/cells").where(F.col("batch_id") <= _seen(spark, path)["batch"])
    return cubes.finalize(cubes.merge_partials(parts, PAYMENT_CUBE, "accumulate"), PAYMENT_CUBE, keep_rows="trips")
