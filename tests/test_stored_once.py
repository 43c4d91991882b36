"""An archive's cube is built once and reused; a record that comes again in a later batch counts once."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cubeflow.plans import archive, demand
from cubeflow.presets import PAYMENT_CUBE
from cubeflow.schema import TRIP_COLUMNS
from cubeflow.streaming.pipeline import process_feed_batch
from cubeflow.streaming.tables import PipelineTables, read_cube, read_reports

QUESTIONS = [
    archive.payment_cube_daily_query, archive.location_cube_daily_query, archive.top_zones_by_distance_daily, archive.cube_clustered_slice,
    archive.cube_preview, archive.hourly_demand_by_zone, archive.zone_hourly_cube, demand.zone_hourly_demand_forecast,
]


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_questions_read_the_stored_cube_and_notice_new_trips(spark, sf001):
    source = tempfile.mkdtemp(prefix="cubeflow-once-")
    path = f"{source}/trip_archive.parquet"
    trips = archive.read_archive(spark, sf001)
    trips.write.parquet(path)
    first = [rows(question(spark, source)) for question in QUESTIONS]
    assert all(first)
    os.rename(path, f"{path}.away")
    assert [rows(question(spark, source)) for question in QUESTIONS] == first
    os.rename(f"{path}.away", path)
    built = archive.current_cube(spark, source, PAYMENT_CUBE)
    assert archive.current_cube(spark, source, PAYMENT_CUBE) == built
    trips.withColumn("arrival_seq", -1 - F.col("arrival_seq")).write.mode("append").parquet(path)
    assert archive.current_cube(spark, source, PAYMENT_CUBE) != built
    assert rows(archive.payment_cube_daily_query(spark, source)) != first[0]


@pytest.fixture
def line(spark, sf001):
    """Makes a record of one valid trip line or, without a trip, of a line that is rejected."""
    value = spark.read.parquet(f"{sf001}/feed_messages.parquet").select(F.decode("value", "UTF-8").alias("v"))
    lines = value.select(F.explode(F.split("v", "\r?\n")).alias("line")).where(F.col("line").rlike("^[0-9]+,20[0-9]{2}-") & (F.size(F.split("line", ",")) == len(TRIP_COLUMNS)))
    text = lines.orderBy("line").first()["line"]
    return lambda offset, valid=True: ("trips", 0, offset, dt.datetime(2025, 3, 1), bytearray((text if valid else "broken,line").encode()))


def test_a_record_that_comes_again_in_a_later_batch_counts_once(spark, line):
    tables = PipelineTables(tempfile.mkdtemp(prefix="cubeflow-again-"))
    tables.ensure(spark, (PAYMENT_CUBE,))
    frame = lambda *records: spark.createDataFrame(records, "topic string, partition int, offset long, timestamp timestamp, value binary")
    batches = [frame(line(0), line(1), line(2, False)), frame(line(1), line(2, False), line(3)), frame(line(4))]

    def state():
        offsets = sorted(r["offset"] for r in spark.read.parquet(tables.archive).collect())
        cube = [r.asDict() for r in read_cube(spark, tables, PAYMENT_CUBE, "accumulate").collect()]
        return offsets, spark.read.parquet(tables.rejects).count(), cube, rows(read_reports(spark, tables))

    for i, batch in enumerate(batches):
        process_feed_batch(batch, i, tables, specs=(PAYMENT_CUBE,))
    once = state()
    assert once[0] == [0, 1, 3, 4] and once[1] == 1
    process_feed_batch(batches[1], 1, tables, specs=(PAYMENT_CUBE,))
    process_feed_batch(batches[0], 0, tables, specs=(PAYMENT_CUBE,))
    assert state() == once
