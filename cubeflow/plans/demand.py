"""Hourly demand per pickup zone, learned from the stored hourly cube.

The forecast for each (zone, hour of day) of the day after the last observed
day is an exponentially weighted mean of that hour's trips on past days:
weight ``alpha ** age_in_days``.  Days without trips count as zero; they need
no rows because the weight sum over a zone's observed span has a closed form
(a geometric series), so the cube is never densified into a zone x day x hour
grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeflow.functions.timeparse import utc_date, utc_hour
from cubeflow.operators.cubes import CELL_TIME, ROWS
from cubeflow.plans.archive import stored_cube
from cubeflow.presets import ZONE_HOURLY_CUBE

ALPHA = 0.8


def hourly_zone_counts(stored_cube: DataFrame) -> DataFrame:
    return stored_cube.select(
        "pulocationid",
        utc_date(CELL_TIME).alias("day"),
        utc_hour(CELL_TIME).alias("hour_of_day"),
        F.col(ROWS).alias("trips"),
    )


def forecast(counts: DataFrame, last_day: dt.date, alpha: float = ALPHA) -> DataFrame:
    """Forecast trips per (zone, hour of day) for ``last_day + 1`` from counts
    on days up to ``last_day``."""
    hist = counts.where(F.col("day") <= F.lit(last_day))
    age = F.datediff(F.lit(last_day), F.col("day"))
    num = hist.groupBy("pulocationid", "hour_of_day").agg(
        F.sum(F.col("trips") * F.pow(F.lit(alpha), age)).alias("_num")
    )
    span = hist.groupBy("pulocationid").agg((F.datediff(F.lit(last_day), F.min("day")) + 1).alias("history_days"))
    den = (1 - F.pow(F.lit(alpha), F.col("history_days"))) / (1 - alpha)
    return num.join(span, "pulocationid").select(
        F.date_add(F.lit(last_day), 1).alias("forecast_date"),
        "pulocationid",
        "hour_of_day",
        (F.col("_num") / den).alias("forecast_trips"),
        F.col("history_days").cast("long").alias("history_days"),
    )


def zone_hourly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-day hourly demand per pickup zone, from the stored hourly cube."""
    counts = hourly_zone_counts(stored_cube(spark, source_dir, ZONE_HOURLY_CUBE))
    last = counts.agg(F.max("day").alias("d")).first()["d"]
    if last is None:
        return forecast(counts, dt.date(1970, 1, 1)).where(F.lit(False))
    return forecast(counts, last)
