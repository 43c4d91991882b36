"""Frequent combinations of trip attributes, and the daily payment cube as it stood after any batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeflow.functions.money import cents, mean
from cubeflow.functions.timeparse import utc_date, utc_hour
from cubeflow.operators.iceberg import frequent_combinations
from cubeflow.plans.archive import built_once, read_archive, valid_pickup_rows
from cubeflow.presets import PICKUP_TS
from cubeflow.sinks.storage import run_folder

#: Those with most values first.
ATTRIBUTES = ["dolocationid", "pulocationid", "hour_of_day", "passenger_count", "ratecodeid", "payment_type", "vendorid"]


def cube_iceberg(spark: SparkSession, source_dir: str, one_in: int = 1000) -> DataFrame:
    """Every combination of trip attributes that covers at least one in ``one_in`` trips, with its mean total."""
    trips = valid_pickup_rows(read_archive(spark, source_dir), [*(a for a in ATTRIBUTES if a != "hour_of_day"), "total_amount"])
    trips = trips.withColumns({"hour_of_day": utc_hour(PICKUP_TS), "total": cents("total_amount")})
    folder = run_folder(spark, "cube_iceberg")

    def keep(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = frequent_combinations(trips, ATTRIBUTES, ["total"], one_in, keep)
    order = ["hour_of_day", "vendorid", "passenger_count", "ratecodeid", "pulocationid", "dolocationid", "payment_type"]
    return found.select(*order, F.col("rows").alias("trips"), mean(F.col("total"), F.col("rows")).alias("avg_total_amount"))


CELL = ["pickup_date", "payment_type", "ratecodeid"]


def payment_history(trips: DataFrame) -> DataFrame:
    """One row per cell of the daily payment cube and batch that touched it, with the cell's
    sums after that batch and the batch that changed it next."""
    batches = trips.groupBy(utc_date(PICKUP_TS).alias("pickup_date"), *CELL[1:], F.col("batch_id").alias("valid_from_batch")).agg(
        F.count("*").alias("trips"), F.sum(cents("total_amount")).alias("total"), F.sum(F.col("passenger_count").cast("long")).alias("passengers")
    )
    # A cell has one row for each batch that touched it, however many trips the batch held.
    order = Window.partitionBy(*CELL).orderBy("valid_from_batch")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(c).over(so_far).alias(c) for c in ("trips", "total", "passengers")]
    return batches.select(*CELL, "valid_from_batch", F.lead("valid_from_batch").over(order).alias("valid_to_batch"), *sums)


def stored_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored history of the daily payment cube, with its measures."""
    columns = [*CELL[1:], "batch_id", "total_amount", "passenger_count"]
    history = built_once(spark, source_dir, "payment_history", lambda: payment_history(valid_pickup_rows(read_archive(spark, source_dir), columns)))
    measures = [mean(F.col("total"), F.col("trips")).alias("avg_total_amount"), F.col("passengers").alias("sum_passenger_count")]
    return history.select(*CELL, "valid_from_batch", "valid_to_batch", "trips", *measures)


def cube_after_batch(spark: SparkSession, source_dir: str, batch_id: int) -> DataFrame:
    """The daily payment cube as it stood after ``batch_id``."""
    valid = (F.col("valid_from_batch") <= batch_id) & (F.col("valid_to_batch").isNull() | (F.col("valid_to_batch") > batch_id))
    return stored_history(spark, source_dir).where(valid).drop("valid_from_batch", "valid_to_batch")


def cube_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state that each cell of the daily payment cube has had, with the batches between which it held."""
    return stored_history(spark, source_dir)
