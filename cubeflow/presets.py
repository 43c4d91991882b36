"""The two cubes of the taxi feed, as specifications rather than code."""

from __future__ import annotations

from cubeflow.operators.cubes import CubeSpec, Measure

PICKUP_TS = "pickup_ts"

PAYMENT_CUBE = CubeSpec(
    name="payment",
    time_column=PICKUP_TS,
    dims=("payment_type", "ratecodeid"),
    measures=(
        Measure("avg", "total_amount", "avg_total_amount"),
        Measure("sum", "passenger_count", "sum_passenger_count"),
    ),
    merge="replace",
    cluster_desc="payment_type",
    time_alias="tpep_pickup_datetime",
)

LOCATION_CUBE = CubeSpec(
    name="location",
    time_column=PICKUP_TS,
    dims=("pulocationid", "ratecodeid"),
    measures=(
        Measure("sum", "trip_distance", "sum_trip_distance"),
        Measure("avg", "total_amount", "avg_total_amount"),
    ),
    merge="replace",
    cluster_desc="pulocationid",
    time_alias="tpep_pickup_datetime",
)

# Hourly demand per pickup zone: small enough to answer profile and forecast
# questions without touching the archive.
ZONE_HOURLY_CUBE = CubeSpec(
    name="zone_hourly",
    time_column=PICKUP_TS,
    dims=("pulocationid",),
    measures=(
        Measure("count", None, "trips"),
        Measure("sum", "total_amount", "sum_total_amount"),
        Measure("sum", "trip_distance", "sum_trip_distance"),
    ),
    time_grain="hour",
    merge="accumulate",
    time_alias="pickup_hour",
)
