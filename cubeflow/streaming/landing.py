"""The landing-folder pipeline: trip CSV files, one file per micro-batch.

Each batch reads the lines of one new file (Spark's file source keeps the list
of files already read in the checkpoint, so a file is read once, also across
restarts), numbers them, validates the
quote-aware fields against a fixed schema, quarantines rejected lines with
path, line number and reason, appends valid rows to the archive, and writes
the batch's payment-cube cells, which overwrite stored cells of older files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cubeflow.functions.timeparse import parse_instant
from cubeflow.operators import cubes
from cubeflow.operators.records import rejected_lines, valid_trips
from cubeflow.plans.landing import classify_landing
from cubeflow.presets import PAYMENT_CUBE, PICKUP_TS
from cubeflow.schema import TRIP_COLUMNS
from cubeflow.sinks import cube_store
from cubeflow.sinks.tables import write_batch_partition
from cubeflow.sources.landing import file_lines, landing_file_stream
from cubeflow.streaming.pipeline import DEFAULT_TRIGGER
from cubeflow.streaming.tables import REPORT_SCHEMA, PipelineTables, partials_schema


def process_landing_batch(read: DataFrame, batch_id: int, tables: PipelineTables) -> dict:
    """Write one micro-batch of landing files, as :func:`landing_file_stream` reads them."""
    spark = read.sparkSession
    lines = file_lines(read).withColumn("batch_id", F.lit(batch_id).cast("long"))
    classified = classify_landing(lines).persist()
    try:
        rejects = rejected_lines(classified).select("path", "line_no", "batch_id", "line", "reason")
        write_batch_partition(rejects, tables.rejects, ["batch_id"])
        trips = valid_trips(classified).withColumn(PICKUP_TS, parse_instant("tpep_pickup_datetime"))
        n = trips.count()
        if n:
            write_batch_partition(trips.select("path", "line_no", "batch_id", *TRIP_COLUMNS), tables.archive, ["batch_id"])
            parts = cubes.partials(trips, PAYMENT_CUBE, "batch_id")
            cube_store.write_cube_batch(parts, tables.cube(PAYMENT_CUBE), PAYMENT_CUBE)
        rejected = rejects.count()
        cells = cube_store.read_cube(spark, tables.cube(PAYMENT_CUBE), partials_schema(spark, PAYMENT_CUBE))
        report = {
            "batch_id": batch_id,
            "rows": n,
            "rejects": rejected,
            "payment_cells": cells.where(F.col("batch_id") == batch_id).count() if n else 0,
            "location_cells": 0,
        }
        write_batch_partition(spark.createDataFrame([report], REPORT_SCHEMA), tables.reports, ["batch_id"])
        return report
    finally:
        classified.unpersist()


def run_landing_pipeline(
    spark: SparkSession,
    folder: str,
    table_root: str,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    tables = PipelineTables(table_root)
    tables.ensure(spark, (PAYMENT_CUBE,))
    writer = (
        landing_file_stream(spark, folder)
        .writeStream.foreachBatch(lambda df, bid: process_landing_batch(df, bid, tables))
        .option("checkpointLocation", tables.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
