"""Medians and distinct counts of a day from an hourly cube.

Neither can be added up from hourly values, so the cells hold sketches, which can be merged:
of amounts (KLL) and of routes (HyperLogLog). A sketch stays small however many trips it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeflow.functions.timeparse import floor_to, utc_date
from cubeflow.operators.cubes import CELL_TIME, ROWS
from cubeflow.plans.archive import built_once, read_archive, valid_pickup_rows
from cubeflow.presets import PICKUP_TS

#: Ranks of amounts are off by about 2.3 / k, here a fifth of a percent.
KLL_K = 1024
#: Distinct counts are off by about 1 / sqrt(2**k), here under one percent.
HLL_K = 14


def sketch_cells(trips: DataFrame) -> DataFrame:
    """One cell per UTC pickup hour and payment type with its rows and sketches."""
    # One number for each pair of zones.
    route = F.col("pulocationid").cast("long") * (1 << 32) + F.col("dolocationid")
    return trips.groupBy(floor_to(PICKUP_TS, "hour").alias(CELL_TIME), "payment_type").agg(
        F.count("*").alias(ROWS),
        F.kll_sketch_agg_double("total_amount", KLL_K).alias("amounts"),
        F.hll_sketch_agg(route, HLL_K).alias("routes"),
    )


def daily_measures(cells: DataFrame, *dims: str) -> DataFrame:
    """Trips, median and 90th percentile of the total amount and distinct routes of each day and ``dims``."""
    days = cells.groupBy(utc_date(CELL_TIME).alias("pickup_date"), *dims).agg(
        F.sum(ROWS).alias("trips"), F.kll_merge_agg_double("amounts", KLL_K).alias("amounts"), F.hll_union_agg("routes").alias("routes")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("amounts", F.lit(q))
    measures: list[Column] = [quantile(0.5).alias("p50_total_amount"), quantile(0.9).alias("p90_total_amount")]
    return days.select("pickup_date", *dims, "trips", *measures, F.hll_sketch_estimate("routes").alias("routes"))


def cube_sketch_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily medians and distinct routes per payment type and over all of them, from the stored hourly cube."""
    columns = ["payment_type", "pulocationid", "dolocationid", "total_amount"]
    cells = built_once(spark, source_dir, "sketch_cells", lambda: sketch_cells(valid_pickup_rows(read_archive(spark, source_dir), columns)))
    total = daily_measures(cells).withColumn("payment_type", F.lit(None).cast("int"))
    return daily_measures(cells, "payment_type").unionByName(total)
