"""Totals stay right when compaction, damaged logs, close pickup times or large amounts come into play."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cubeflow.functions.money import cents
from cubeflow.operators import cubes
from cubeflow.operators.batches import assign_batches
from cubeflow.plans.archive import archive_payment_cube, cube_clustered_slice, cube_preview, hourly_demand_by_zone, payment_cube_daily_query, read_archive
from cubeflow.presets import PAYMENT_CUBE, PICKUP_TS
from cubeflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from cubeflow.sinks import cube_store
from cubeflow.sinks.tables import write_batch_partition
from cubeflow.streaming import tables as T
from cubeflow.streaming.watermarked import read_watermarked_cube, start_watermarked_cube

NOON = dt.datetime(2025, 3, 1, 12)


@pytest.fixture
def tables(spark):
    found = T.PipelineTables(os.path.join(tempfile.mkdtemp(prefix="cubeflow-lost-"), "tables"))
    found.ensure(spark, (PAYMENT_CUBE,))
    return found


def write(spark, tables, batch_id, trips, finished=True):
    """A batch of the payment cube: ``trips`` are (pickup, total amount, passengers)."""
    empty = dict.fromkeys(TRIP_COLUMNS)
    rows = [{**empty, "payment_type": 1, "ratecodeid": 1, "total_amount": a, "passenger_count": n} for _, a, n in trips]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TRIP_SCHEMA) + f", {PICKUP_TS} timestamp, batch_id long"
    frame = spark.createDataFrame([tuple(r[c] for c in TRIP_COLUMNS) + (t, batch_id) for r, (t, _, _) in zip(rows, trips)], schema)
    cube_store.write_cube_batch(cubes.partials(frame, PAYMENT_CUBE, "batch_id"), tables.cube(PAYMENT_CUBE), PAYMENT_CUBE)
    if finished:
        report = spark.createDataFrame([(len(trips), 0, 1, 0, batch_id)], T.REPORT_SCHEMA)
        write_batch_partition(report, tables.reports, ["batch_id"])


def cells(spark, tables, mode):
    return sorted(tuple(r) for r in T.read_cube(spark, tables, PAYMENT_CUBE, mode).collect())


def test_compacting_for_one_merge_mode_leaves_the_other(spark, tables):
    write(spark, tables, 0, [(NOON, 10.0, 1), (NOON, 20.0, 1)])
    write(spark, tables, 1, [(NOON, 60.0, 1)])
    before = {mode: cells(spark, tables, mode) for mode in ("replace", "accumulate")}
    T.compact_cube_table(spark, tables, PAYMENT_CUBE, "replace")
    assert {mode: cells(spark, tables, mode) for mode in before} == before
    assert before["replace"] != before["accumulate"]


def test_compaction_beside_a_batch_that_is_being_written(spark, tables):
    hours = [NOON + dt.timedelta(days=i) for i in range(3)]
    write(spark, tables, 0, [(hours[0], 1.0, 1)])
    write(spark, tables, 1, [(hours[1], 1.0, 1)], finished=False)
    T.compact_cube_table(spark, tables, PAYMENT_CUBE, "accumulate")
    write(spark, tables, 1, [(hours[1], 1.0, 1), (hours[2], 1.0, 1)])
    assert len(cells(spark, tables, "accumulate")) == 3


def test_a_cube_without_batches_is_empty(spark, tables):
    assert cells(spark, tables, "replace") == []
    T.compact_cube_table(spark, tables, PAYMENT_CUBE, "replace")
    assert cells(spark, tables, "replace") == []


def test_overlapping_log_ranges_keep_every_offset(spark):
    log = spark.createDataFrame([(0, "t", 0, 0, 100), (1, "t", 0, 30, 50), (2, "t", 0, 90, 120)], "batch_id long, topic string, partition int, start_offset long, end_offset long")
    records = spark.range(125).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    found = {r.offset: r.batch_id for r in assign_batches(records, log).collect()}
    assert found == {i: 0 if i < 100 else 2 if i < 120 else 3 for i in range(125)}


def test_amounts_that_do_not_fit_stop_the_job(spark):
    amounts = spark.createDataFrame([(1.25,), (None,)], "a double")
    assert [str(r[0]) for r in amounts.select(cents("a")).collect()] == ["1.25", "None"]
    with pytest.raises(Exception, match="not an amount"):
        spark.createDataFrame([(1e17,)], "a double").select(F.sum(cents("a"))).collect()


def test_watermarked_cells_keep_microseconds(spark):
    folder = tempfile.mkdtemp(prefix="cubeflow-close-")
    line = "1,2025-03-01 12:00:00.{},2025-03-01 12:10:00,1,1.0,1,N,1,2,1,5.0,0,0,0,0,0,5.0"
    value = "\n".join(line.format(f) for f in ("000100", "000200")).encode()
    row = (None, value, "t", 0, 0, NOON)
    spark.createDataFrame([row], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp").write.parquet(f"{folder}/in")
    messages = spark.readStream.schema(spark.read.parquet(f"{folder}/in").schema).parquet(f"{folder}/in")
    start_watermarked_cube(messages, f"{folder}/out", f"{folder}/checkpoint", available_now=True).awaitTermination()
    assert sorted(r.trips for r in read_watermarked_cube(spark, f"{folder}/out").collect()) == [1, 1]


def test_cube_queries_over_an_empty_archive(spark, sf001):
    folder = tempfile.mkdtemp(prefix="cubeflow-empty-")
    read_archive(spark, sf001).limit(0).write.parquet(f"{folder}/trip_archive.parquet")
    for query in (archive_payment_cube, payment_cube_daily_query, cube_preview, cube_clustered_slice, hourly_demand_by_zone):
        assert query(spark, folder).count() == 0
