"""The topic-feed pipeline: one micro-batch fans out to every table.

For each micro-batch (``foreachBatch``):

1. records are deduplicated by (topic, partition, offset), split into lines,
   validated and typed, and the result is persisted once; records that an
   earlier batch has written are left out;
2. rejected lines go to the quarantine table (the stream never stops for a
   bad line);
3. if the batch holds no valid row nothing else is written;
4. valid rows are appended to the Parquet archive, then each cube's per-batch
   cell partials are written, then the keyed raw-trip rows;
5. a report row records the batch's valid rows, rejects and each cube's own
   cell count, taken with ``Observation`` from the writes themselves.

Every write overwrites only the batch's own ``batch_id`` partition, so when
Spark re-runs a batch after a failure (same id, same offsets, from the
checkpoint) the tables end exactly as if it had run once.  Committed batches
are never re-read: the checkpoint holds the offsets.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cubeflow.functions.timeparse import parse_instant
from cubeflow.operators import cubes
from cubeflow.operators.records import distinct_records, parse_feed, rejected_lines, valid_trips
from cubeflow.presets import LOCATION_CUBE, PAYMENT_CUBE, PICKUP_TS
from cubeflow.schema import TRIP_COLUMNS
from cubeflow.sinks import cube_store
from cubeflow.sinks.tables import write_batch_partition
from cubeflow.sources.feed import kafka_stream, message_file_stream
from cubeflow.streaming.tables import PipelineTables

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "5 seconds"
CUBES = (PAYMENT_CUBE, LOCATION_CUBE)
LINE_COLUMNS = ["topic", "partition", "offset", "line_no"]


class RejectedLineError(ValueError):
    """Raised under ``on_error="fail"`` when a batch holds an invalid line."""


ON_ERROR = ("quarantine", "fail")


RECORD_KEY = ["topic", "partition", "offset"]


def without_redelivered(classified: DataFrame, batch_id: int, tables: PipelineTables) -> DataFrame:
    """The batch's lines without records that an earlier batch has written.

    The table of offsets keeps the first and last offset that each batch read of
    a topic partition.  Only when the batch reaches back into earlier ranges are
    the record keys of those batches read.
    """
    spark = classified.sparkSession
    ranges = classified.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    write_batch_partition(ranges.withColumn("batch_id", F.lit(batch_id).cast("long")), tables.offsets, ["batch_id"])
    kinds = T.StructType([*ranges.schema.fields, T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(kinds).parquet(tables.offsets)
    own = log.where(F.col("batch_id") == batch_id).select("topic", "partition", F.col("first").alias("from"), F.col("last").alias("to"))
    again = log.where(F.col("batch_id") < batch_id).join(own, ["topic", "partition"])
    since = again.where((F.col("first") <= F.col("to")) & (F.col("last") >= F.col("from"))).agg(F.min("batch_id")).first()[0]
    if since is None:
        return classified
    kinds = T.StructType([*[classified.schema[c] for c in RECORD_KEY], T.StructField("batch_id", T.LongType())])
    written = [
        spark.read.schema(kinds).parquet(path).where(F.col("batch_id").between(since, batch_id - 1)).select(*RECORD_KEY)
        for path in (tables.archive, tables.rejects)
    ]
    return classified.join(written[0].unionByName(written[1]).distinct(), RECORD_KEY, "left_anti")


def process_feed_batch(
    batch: DataFrame, batch_id: int, tables: PipelineTables, specs=CUBES, on_error: str = "quarantine"
) -> dict:
    """Write one micro-batch of topic records to every table; returns its report.

    ``on_error="quarantine"`` (the default) sends invalid lines to the rejects
    table; ``"fail"`` stops the batch before anything is written, for feeds
    where one malformed line must halt ingestion.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    spark = batch.sparkSession
    records = distinct_records(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
    parsed = parse_feed(records).persist()
    try:
        classified = without_redelivered(parsed, batch_id, tables)
        counts = classified.where(F.col("kind") == "data").agg(
            F.count_if(F.col("reason").isNull()).alias("rows"),
            F.count_if(F.col("reason").isNotNull()).alias("rejects"),
        ).first()
        report = {"batch_id": batch_id, "rows": counts["rows"], "rejects": counts["rejects"]}
        if counts["rejects"] and on_error == "fail":
            first = rejected_lines(classified).select("topic", "partition", "offset", "line_no", "reason").first()
            raise RejectedLineError(f"batch {batch_id}: invalid line {first.asDict()}")
        if counts["rejects"]:
            rejects = rejected_lines(classified).select(*LINE_COLUMNS, "batch_id", "line", "reason")
            write_batch_partition(rejects, tables.rejects, ["batch_id"])
        cells = {}
        if counts["rows"]:
            trips = valid_trips(classified).withColumn(PICKUP_TS, parse_instant("tpep_pickup_datetime"))
            write_batch_partition(
                trips.select(*TRIP_COLUMNS, "batch_id", *LINE_COLUMNS, "timestamp"), tables.archive, ["batch_id"]
            )
            for spec in specs:
                obs = Observation()
                parts = cubes.partials(trips, spec, "batch_id").observe(obs, F.count(F.lit(1)).alias("n"))
                cube_store.write_cube_batch(parts, tables.cube(spec), spec)
                cells[spec.name] = int(obs.get["n"])
            keyed = trips.select(
                "total_amount",
                PICKUP_TS,
                *[c for c in TRIP_COLUMNS if c not in ("total_amount", "tpep_pickup_datetime")],
                "batch_id",
                "timestamp",
                *LINE_COLUMNS,
            )
            write_batch_partition(keyed, tables.keyed, ["batch_id"])
        report["payment_cells"] = cells.get(PAYMENT_CUBE.name, 0)
        report["location_cells"] = cells.get(LOCATION_CUBE.name, 0)
        row = spark.createDataFrame(
            [report], "batch_id long, rows long, rejects long, payment_cells long, location_cells long"
        )
        write_batch_partition(row, tables.reports, ["batch_id"])
        log.info("batch %s: %s valid rows, %s rejects", batch_id, counts["rows"], counts["rejects"])
        return report
    finally:
        parsed.unpersist()


def start_feed_pipeline(
    messages: DataFrame,
    tables: PipelineTables,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    query_name: str | None = None,
    on_error: str = "quarantine",
    specs: tuple = CUBES,
) -> StreamingQuery:
    """Start the pipeline over a streaming DataFrame of topic records.

    ``trigger`` is the micro-batch interval; ``available_now`` processes what
    is available and stops (backfills, tests).  ``specs`` are the cubes kept
    up to date: the two presets by default, or any specs in force from the
    configuration table (``cubeflow.plans.config.specs_in_force``).  The checkpoint lives with the
    tables, so batch ids and outputs stay consistent across restarts.
    """
    tables.ensure(messages.sparkSession, tuple(specs))
    writer = (
        messages.writeStream.foreachBatch(
            lambda df, bid: process_feed_batch(df, bid, tables, specs=specs, on_error=on_error)
        )
        .option("checkpointLocation", tables.checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_topic_pipeline(
    spark: SparkSession,
    brokers: str,
    topics: str,
    table_root: str,
    trigger: str = DEFAULT_TRIGGER,
    max_offsets_per_trigger: int | None = None,
) -> StreamingQuery:
    """Subscribe to ``topics`` (comma-separated) from the earliest offset and
    keep the archive, quarantine, cubes and keyed table under ``table_root``."""
    return start_feed_pipeline(
        kafka_stream(spark, brokers, topics, max_offsets_per_trigger), PipelineTables(table_root), trigger
    )


def run_captured_pipeline(
    spark: SparkSession, message_folder: str, table_root: str, available_now: bool = True, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """The same pipeline over Parquet files of captured records, one file per
    micro-batch in modification order."""
    return start_feed_pipeline(
        message_file_stream(spark, message_folder), PipelineTables(table_root), trigger, available_now
    )
