"""The results a stream over the topic feed leaves behind.

The captured feed runs once through the streaming job (see
:mod:`cubeflow.plans.full_run`); these jobs read the tables that it wrote.  A
cube under ``replace`` keeps, per cell, the partials of the last batch holding
the cell (the upsert behaviour); under ``accumulate`` it adds every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeflow.functions.money import mean
from cubeflow.functions.timeparse import utc_date
from cubeflow.operators import cubes
from cubeflow.operators.batches import BROADCAST_LOG_ROWS, logged_batches
from cubeflow.operators.cubes import CELL_TIME
from cubeflow.plans.archive import tasks_for
from cubeflow.plans.feed import read_progress
from cubeflow.plans.full_run import STREAM_LOCATION, STREAM_PAYMENT, keys_by_batch, rows_by_batch, run_capture, stream_window_counts_live
from cubeflow.presets import LOCATION_CUBE, PAYMENT_CUBE, PICKUP_TS
from cubeflow.schema import LINE_KEY, TRIP_COLUMNS
from cubeflow.streaming.feed_run import cube_table, read_cube, read_keyed_trips

HOUR_MICROS = 3_600_000_000


def streamed_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trips that the stream archived, with batch, record position, record time and pickup instant."""
    return run_capture(spark, source_dir).read(spark, "archive")


def stream_trips_to_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed rows the stream appended to the archive, one per valid line."""
    return streamed_trips(spark, source_dir).select(*TRIP_COLUMNS, "batch_id", *LINE_KEY)


def stream_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine table: every non-blank, non-header line that fails validation."""
    return run_capture(spark, source_dir).read(spark, "rejects").select(*LINE_KEY, "batch_id", "line", "reason")


def stream_payment_cube_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment cube as stored when each batch's cells overwrite stored cells."""
    return read_cube(spark, run_capture(spark, source_dir), STREAM_PAYMENT, "replace")


def stream_location_cube_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location cube as stored when each batch's cells overwrite stored cells."""
    return read_cube(spark, run_capture(spark, source_dir), STREAM_LOCATION, "replace")


def stream_payment_cube_accumulate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment cube kept cumulatively over every batch."""
    return read_cube(spark, run_capture(spark, source_dir), STREAM_PAYMENT, "accumulate")


def stream_location_cube_accumulate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location cube kept cumulatively over every batch."""
    return read_cube(spark, run_capture(spark, source_dir), STREAM_LOCATION, "accumulate")


def stream_batch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch: valid rows, rejects, and cells written to each cube, counted from the tables as written."""
    tables = run_capture(spark, source_dir)
    counted = {"rows": rows_by_batch(tables.read(spark, "archive")), "rejects": rows_by_batch(tables.read(spark, "rejects"))}
    for name, spec in (("payment_cells", STREAM_PAYMENT), ("location_cells", STREAM_LOCATION)):
        counted[name] = keys_by_batch(tables.read(spark, cube_table(spec)), cubes.cell_keys(spec))
    out = logged_batches(read_progress(spark, source_dir), tables.read(spark, "batches"))
    for name, counts in counted.items():
        out = out.join(counts.select("batch_id", F.col("written").alias(name)), "batch_id", "left")
    return out.fillna(0)


def raw_keyed_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole trips keyed by (total amount, pickup instant); the last arrival wins."""
    trips = read_keyed_trips(spark, run_capture(spark, source_dir))
    rest = [c for c in TRIP_COLUMNS if c not in ("total_amount", "tpep_pickup_datetime")]
    return trips.select("total_amount", F.col(PICKUP_TS).alias("tpep_pickup_datetime"), *rest, "batch_id", *LINE_KEY)


def cells_spanning_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment cells whose trips lie in several batches, with the cell's
    values under overwrite and under accumulation side by side."""
    spec = PAYMENT_CUBE
    parts = cubes.partials(streamed_trips(spark, source_dir), spec, "batch_id")
    cols = spec.partial_columns()
    keys = cubes.cell_keys(spec)
    agg = parts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"),
        *[F.sum(c).alias(f"_a_{c}") for c in cols],
    ).where(F.col("batches") >= 2)
    return agg.select(
        F.col(CELL_TIME).alias("tpep_pickup_datetime"),
        "payment_type",
        "ratecodeid",
        F.col("batches").cast("int"),
        "first_batch",
        "last_batch",
        mean(F.col("_r.avg_total_amount__sum"), F.col("_r.avg_total_amount__n")).alias("replace_avg_total_amount"),
        F.col("_r.sum_passenger_count__sum").cast("long").alias("replace_sum_passenger_count"),
        mean(F.col("_a_avg_total_amount__sum"), F.col("_a_avg_total_amount__n")).alias("accumulate_avg_total_amount"),
        F.col("_a_sum_passenger_count__sum").cast("long").alias("accumulate_sum_passenger_count"),
    )


def feed_late_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day: trips, trips sent more than an hour after pickup, worst delay."""
    trips = streamed_trips(spark, source_dir)
    lateness = F.unix_micros("timestamp") - F.unix_micros(PICKUP_TS)
    agg = trips.groupBy(utc_date(PICKUP_TS).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(lateness > HOUR_MICROS).alias("late_trips"),
        F.max(lateness).alias("_max"),
    )
    secs = F.floor(F.col("_max") / F.lit(1_000_000)).cast("long")
    return agg.select("pickup_date", "trips", "late_trips", secs.alias("max_lateness_seconds"))


def reject_reason_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected feed lines per UTC day of their record and reason."""
    rejects = run_capture(spark, source_dir).read(spark, "rejects")
    per_record = rejects.groupBy(utc_date("timestamp").alias("day"), "reason", "topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    return per_record.groupBy("day", "reason").agg(
        F.sum("_lines").cast("long").alias("rejects"), F.count(F.lit(1)).alias("records")
    )


def pickup_window_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per ten-minute pickup window and pickup zone, from the state that the stream keeps."""
    return stream_window_counts_live(spark, source_dir).select("window_start", "pulocationid", "trips", "sum_total_amount")


WATERMARK_DELAY_MICROS = HOUR_MICROS


def watermark_per_batch(per_batch_max: DataFrame, delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """(batch_id, watermark_us) from (batch_id, _max_us): the largest pickup
    instant of all earlier batches minus the delay, null for the first batch
    with rows.  One row per batch; the running max is a window over that
    small table."""
    seen = F.max("_max_us").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
    return per_batch_max.select("batch_id", (seen - F.lit(delay_micros)).alias("watermark_us"))


def watermarked_payment_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative payment cube that drops rows more than an hour behind the
    event time seen in earlier batches.

    Late trips are left out before anything is grouped.  The others are dealt
    out by pickup instant, so that one shuffle serves both the partials of each
    batch and their merge.
    """
    spec = PAYMENT_CUBE
    trips = streamed_trips(spark, source_dir)
    per_batch = trips.groupBy("batch_id").agg(F.max(F.unix_micros(PICKUP_TS)).alias("_max_us"))
    # One row per batch (at most the log's rows plus one): broadcast when the
    # log is within bounds, else the join shuffles and AQE splits a batch
    # that holds many trips.
    marks = watermark_per_batch(per_batch)
    if read_progress(spark, source_dir).count() + 1 <= BROADCAST_LOG_ROWS:
        marks = F.broadcast(marks)
    kept = trips.join(marks, "batch_id").where(
        F.col("watermark_us").isNull() | (F.unix_micros(PICKUP_TS) >= F.col("watermark_us"))
    )
    parts = cubes.partials(kept.repartition(tasks_for(trips), PICKUP_TS), spec, "batch_id")
    return cubes.finalize(cubes.merge_partials(parts, spec, "accumulate"), spec, keep_rows="trips")


def payment_cube_compacted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The streamed payment cube stored per batch, then compacted to one
    partial per cell (overwrite merge) and read back from the compacted table."""
    from cubeflow.sinks import cube_store
    from cubeflow.sinks.storage import run_folder

    root = run_folder(spark, "payment_cube_compaction")
    batches = f"{root}/batches"
    parts = cubes.partials(streamed_trips(spark, source_dir), PAYMENT_CUBE, "batch_id")
    cube_store.write_cube_batch(parts, batches, PAYMENT_CUBE, by_day=False)
    version = cube_store.compact_cube(spark, batches, PAYMENT_CUBE, "replace", f"{root}/compacted")
    return cubes.finalize(cube_store.read_cube(spark, version), PAYMENT_CUBE)


def location_cube_compacted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The streamed location cube stored per batch, then compacted to one
    partial per cell under the cumulative merge and read back; compaction
    must not change what a reader of the accumulated cube sees."""
    from cubeflow.sinks import cube_store
    from cubeflow.sinks.storage import run_folder

    root = run_folder(spark, "location_cube_compaction")
    batches = f"{root}/batches"
    parts = cubes.partials(streamed_trips(spark, source_dir), LOCATION_CUBE, "batch_id")
    cube_store.write_cube_batch(parts, batches, LOCATION_CUBE, by_day=False)
    version = cube_store.compact_cube(spark, batches, LOCATION_CUBE, "accumulate", f"{root}/compacted")
    return cubes.finalize(cube_store.read_cube(spark, version), LOCATION_CUBE)
