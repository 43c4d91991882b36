"""Keeps a stored cube of the trip archive current, one day of arrivals after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeflow.functions.timeparse import utc_date
from cubeflow.operators import cubes
from cubeflow.operators.cubes import CELL_TIME, ROWS
from cubeflow.plans.archive import LOCATION_DAILY, digest, partials_schema, read_archive, spec_columns, valid_pickup_rows
from cubeflow.sinks.growing_cube import GrowingCube
from cubeflow.sinks.storage import shared_root
from cubeflow.sources.tables import read_table

LOG = "arrival_date date, trips long, cells_added long, cells_changed long, oldest_pickup_date date"


def nightly_cube(spark: SparkSession, source_dir: str) -> GrowingCube:
    """The daily location cube as the last refresh left it."""
    root = f"{shared_root(spark)}/cubeflow/nightly_cubes/{digest(source_dir)}/{LOCATION_DAILY.name}"
    return GrowingCube.current(spark, root, LOCATION_DAILY, partials_schema(spark, LOCATION_DAILY))


def new_arrivals(spark: SparkSession, source_dir: str, after: str | None) -> tuple[DataFrame, str | None]:
    """Trips that arrived on days later than ``after``, with ``arrival_date``, and the last such day.

    A batch arrives when it is first planned. Batch ids rise with time, so their range
    keeps the scan away from row groups of older trips."""
    log = read_table(spark, source_dir, "archive_batches").groupBy("batch_id").agg(utc_date(F.min("planned_at")).alias("arrival_date"))
    pending = log.where("arrival_date is not null")
    if after is not None:
        pending = pending.where(F.col("arrival_date") > F.lit(after).cast("date"))
    first, last, day = pending.agg(F.min("batch_id"), F.max("batch_id"), F.max("arrival_date")).first()
    trips = read_archive(spark, source_dir).where(F.col("batch_id").between(first, last))
    rows = valid_pickup_rows(trips, [*spec_columns(LOCATION_DAILY), "batch_id"])
    return rows.join(pending, "batch_id"), str(day) if day else after


def changes_by_day(new: DataFrame, held: DataFrame) -> DataFrame:
    """How each day's arrivals change the cube: ``new`` has their partials by cell and
    ``arrival_date``, ``held`` the cells that the cube had before."""
    keys = cubes.cell_keys(LOCATION_DAILY)
    first = F.min("arrival_date").over(Window.partitionBy(*keys))
    cells = new.withColumn("first", first).join(held.select(*keys, F.lit(True).alias("known")), keys, "left")
    added = F.col("known").isNull() & (F.col("arrival_date") == F.col("first"))
    return cells.groupBy("arrival_date").agg(
        F.sum(ROWS).alias("trips"),
        F.count_if(added).alias("cells_added"),
        F.count_if(~added).alias("cells_changed"),
        F.min(utc_date(CELL_TIME)).alias("oldest_pickup_date"),
    )


def refresh_nightly_cube(spark: SparkSession, source_dir: str) -> GrowingCube:
    """Folds in the trips of all days that arrived since the last refresh.

    Several days take one pass: each is logged as if it had been folded in alone, in order."""
    cube = nightly_cube(spark, source_dir)
    trips, day = new_arrivals(spark, source_dir, cube.marker)
    if day == cube.marker:
        return cube
    partials = cubes.partials(trips, LOCATION_DAILY, "arrival_date")
    return cube.refreshed(partials, day, log=changes_by_day)


def cube_nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each day's newly archived trips added to the stored daily location cube and changed in it."""
    return refresh_nightly_cube(spark, source_dir).logs(spark, LOG)
