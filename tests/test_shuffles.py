"""How often and how evenly jobs move their rows: what decides whether they keep up with larger tables."""

import dataclasses
import datetime
import re

from cubeflow.operators import cubes
from cubeflow.operators.upsert import latest_per_key
from cubeflow.plans import archive, stream, trips
from cubeflow.plans.full_run import STREAM_LOCATION, STREAM_PAYMENT
from cubeflow.presets import LOCATION_CUBE, PAYMENT_CUBE
from cubeflow.sinks import cube_store
from cubeflow.streaming.feed_run import cube_table, same_cells


def shuffles(frame) -> list[str]:
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"(?<!Broadcast)Exchange (\w+\(.*)", plan)


def test_watermarked_cube_moves_trips_once(spark, sf001):
    by_cell = [s for s in shuffles(stream.watermarked_payment_cube(spark, sf001)) if "pickup_ts" in s or "cell_time" in s]
    assert len(by_cell) == 1


def test_equal_cubes_are_built_once():
    text_time = {"time_column": "tpep_pickup_datetime", "merge": "accumulate"}
    daily = dataclasses.replace(LOCATION_CUBE, name="daily", time_grain="day", **text_time)
    same = same_cells([STREAM_PAYMENT, STREAM_LOCATION, dataclasses.replace(PAYMENT_CUBE, **text_time), daily])
    assert same == {cube_table(PAYMENT_CUBE): cube_table(STREAM_PAYMENT)}


def test_latest_rows_travel_without_a_second_copy_of_their_order(spark):
    rows = spark.createDataFrame([(1, 5, "old"), (1, 7, "new"), (2, 3, None)], "key int, at int, note string")
    latest = latest_per_key(rows, ["key"], ["at"])
    assert sorted(map(tuple, latest.collect())) == [(1, 7, "new"), (2, 3, None)]
    assert "max_by" not in latest._jdf.queryExecution().executedPlan().toString()


def test_many_batches_are_written_without_a_folder_for_each_day(spark, tmp_path):
    days = [datetime.datetime(2025, 3, day, 12) for day in range(1, 11)]
    rows = [(at, 1, 1, 10.0, 2, batch) for at in days for batch in (0, 1)]
    frame = spark.createDataFrame(rows, "pickup_ts timestamp, payment_type int, ratecodeid int, total_amount double, passenger_count int, batch_id long")
    batches = str(tmp_path / "batches")
    cube_store.write_cube_batch(cubes.partials(frame, PAYMENT_CUBE, "batch_id"), batches, PAYMENT_CUBE, by_day=False)
    assert sorted(p.name for p in (tmp_path / "batches").glob("*=*")) == ["batch_id=0", "batch_id=1"]
    assert not list((tmp_path / "batches").glob("*/*=*"))
    for mode, passengers in (("replace", 2), ("accumulate", 4)):
        version = cube_store.compact_cube(spark, batches, PAYMENT_CUBE, mode, str(tmp_path / mode))
        cells = cubes.finalize(cube_store.read_cube(spark, version), PAYMENT_CUBE)
        assert {r["sum_passenger_count"] for r in cells.collect()} == {passengers} and cells.count() == len(days)


def test_both_cubes_share_one_shuffle(spark, sf001):
    assert len(shuffles(archive.both_cubes_one_scan(spark, sf001))) == 1


def test_fares_are_scored_where_the_trips_are(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the archive were large
    try:
        plan = trips.trip_fare_scores(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_cells_of_exact_times_need_one_shuffle(spark, sf001):
    rows = archive.read_archive(spark, sf001)
    assert len(shuffles(archive.archive_partials(rows, PAYMENT_CUBE, archive.tasks_for(rows)))) == 1
