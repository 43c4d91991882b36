"""Stored tables: compaction, cube layout, reset, and plans that read cubes only."""

import os

from pyspark.sql import functions as F

from cubeflow.plans import archive, demand, full_run, maintenance
from cubeflow.presets import LOCATION_CUBE
from cubeflow.sinks import cube_store
from cubeflow.sinks.storage import run_folder
from cubeflow.sinks.tables import current_version


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_compaction_publishes_a_complete_partitioned_version(spark, sf001):
    root = run_folder(spark, "test_compact")
    version = archive.compact_archive(spark, archive.read_archive(spark, sf001), root)
    assert current_version(spark, root) == version
    local = version.replace("file:", "")
    parts = [p for p in os.listdir(local) if p.startswith("pickup_date=")]
    assert "pickup_date=__HIVE_DEFAULT_PARTITION__" in parts
    assert spark.read.parquet(version).count() == archive.archive_dedupe(spark, sf001).count()


def test_cube_slice_read_prunes_and_pushes_down(spark, sf001):
    path = archive.store_archive_cube(spark, archive.read_archive(spark, sf001), LOCATION_CUBE, "test_slice")
    t = cube_store.read_cube(spark, path).agg(F.min(F.unix_micros("cell_time"))).first()[0]
    plan = _plan(cube_store.read_cube_slice(spark, path, t))
    assert "PartitionFilters: [isnotnull(cell_date" in plan
    assert "PushedFilters: [IsNotNull(cell_time), EqualTo(cell_time" in plan


def test_cube_queries_read_only_the_cube(spark, sf001):
    for job in (archive.payment_cube_daily_query, archive.location_cube_daily_query, archive.hourly_demand_by_zone):
        plan = _plan(job(spark, sf001))
        assert "trip_archive" not in plan


def test_no_python_in_batch_plans(spark, sf001):
    for job in (archive.archive_payment_cube, archive.both_cubes_one_scan, archive.payment_cube_rollup):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_one_scan_for_both_cubes(spark, sf001):
    plan = _plan(archive.both_cubes_one_scan(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_reset_empties_the_tables_of_the_stream_until_it_runs_again(spark, sf001):
    before = full_run.run_capture(spark, sf001)
    rows = {r["table_name"]: r for r in maintenance.cube_tables_reset(spark, sf001).collect()}
    assert {"archive", "rejects", "keyed_trips"} < set(rows) and any(name.startswith("cube_") for name in rows)
    assert all(r["rows_after"] == 0 for r in rows.values()) and rows["archive"]["rows_before"] > 0
    assert {r["checkpoint"] for r in rows.values()} != {before.checkpoint}
    rebuilt = full_run.run_capture(spark, sf001)
    assert rebuilt.root != before.root
    for name in ("archive", "keyed_trips"):
        assert rebuilt.read(spark, name).count() == rows[name]["rows_before"]


def test_forecast_beats_yesterday_on_held_out_day(spark, sf01):
    path = archive.store_archive_cube(spark, archive.read_archive(spark, sf01), demand.ZONE_HOURLY_CUBE, "test_fc")
    counts = demand.hourly_zone_counts(cube_store.read_cube(spark, path)).cache()
    last = counts.agg(F.max("day")).first()[0]
    train_end = last - __import__("datetime").timedelta(days=1)
    fc = {(r["pulocationid"], r["hour_of_day"]): r["forecast_trips"] for r in demand.forecast(counts, train_end).collect()}
    actual = {(r["pulocationid"], r["hour_of_day"]): r["trips"] for r in counts.where(F.col("day") == last).collect()}
    yesterday = {(r["pulocationid"], r["hour_of_day"]): r["trips"] for r in counts.where(F.col("day") == train_end).collect()}
    keys = set(fc) | set(actual)
    mae = sum(abs(fc.get(k, 0.0) - actual.get(k, 0)) for k in keys) / len(keys)
    base = sum(abs(yesterday.get(k, 0) - actual.get(k, 0)) for k in keys) / len(keys)
    assert mae < base
