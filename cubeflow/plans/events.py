"""Stand-in trips derived from a generic ``events`` table.

When no taxi data is at hand, every event row with a time, a user and a value
becomes one trip whose fields are fixed functions of the event: the value in
cents is the fare, the pickup is the event time cut to the hour, and
``event_id % 3`` plays the role of the micro-batch.  The taxi cubes then run
unchanged on these trips, which gives a deterministic check of the cube
engine, the last-batch-wins upsert and the keyed raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeflow.functions.timeparse import parse_instant
from cubeflow.operators import cubes
from cubeflow.operators.upsert import latest_per_key
from cubeflow.presets import LOCATION_CUBE, PAYMENT_CUBE, PICKUP_TS
from cubeflow.sources.tables import read_table

BATCHES = 3


def events_trips(events: DataFrame) -> DataFrame:
    """Trips from events; ``%`` keeps the dividend's sign, as in Spark SQL."""
    e = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("value").isNotNull())
    eid, uid = F.col("event_id"), F.col("user_id")
    fare = F.round(F.col("value") * 100).cast("long")
    total = (
        fare
        + (eid % 3) * 50
        + (uid % 5) * 75
        + 80
        + F.when(eid % 20 == 0, F.lit(554)).otherwise(F.lit(0))
    )
    hour_text = F.format_string(
        "%04d-%02d-%02d %02d:00:00", F.year("ts"), F.month("ts"), F.dayofmonth("ts"), F.hour("ts")
    )
    payment = (
        F.when(F.col("event_type").isin("purchase", "click"), 1)
        .when(F.col("event_type") == "view", 2)
        .when(F.col("event_type") == "signup", 3)
        .otherwise(4)
    )
    rate = F.when(uid % 10 == 8, 2).when(uid % 10 == 9, 5).otherwise(1)
    return e.select(
        (1 + eid % 2).cast("int").alias("vendorid"),
        hour_text.alias("tpep_pickup_datetime"),
        parse_instant(hour_text).alias(PICKUP_TS),
        (1 + (eid + uid) % 6).cast("int").alias("passenger_count"),
        ((fare % 2000).cast("double") / 100).alias("trip_distance"),
        rate.cast("int").alias("ratecodeid"),
        (1 + uid % 7).cast("int").alias("pulocationid"),
        payment.cast("int").alias("payment_type"),
        (total.cast("double") / 100).alias("total_amount"),
        eid.alias("seq"),
        (eid % BATCHES).alias("batch_id"),
    )


def _trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return events_trips(read_table(spark, source_dir, "events"))


def events_trip_payment_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment cube over stand-in trips (every batch counts)."""
    return cubes.finalize(cubes.build(_trips(spark, source_dir), PAYMENT_CUBE, "accumulate"), PAYMENT_CUBE)


def events_trip_location_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location cube over stand-in trips (every batch counts)."""
    return cubes.finalize(cubes.build(_trips(spark, source_dir), LOCATION_CUBE, "accumulate"), LOCATION_CUBE)


def events_trip_payment_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment cube where the last batch holding a cell replaces it."""
    return cubes.finalize(cubes.build(_trips(spark, source_dir), PAYMENT_CUBE, "replace"), PAYMENT_CUBE)


def events_trip_keyed_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed raw-trip table: one trip per (total amount, pickup text), the last
    arrival (largest batch, then sequence, then distance) winning."""
    latest = latest_per_key(
        _trips(spark, source_dir),
        key=["total_amount", "tpep_pickup_datetime"],
        order=["batch_id", "seq", "trip_distance"],
        keep=["vendorid", "trip_distance", "seq"],
    )
    return latest.select("total_amount", "tpep_pickup_datetime", "vendorid", "trip_distance", "seq")
