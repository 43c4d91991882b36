"""The streaming job over a feed: readers see a micro-batch in all tables or in none."""

import tempfile
from functools import reduce
from operator import and_

import pytest
from pyspark.sql import functions as F

from cubeflow.operators.reconcile import find_faults
from cubeflow.plans.feed import read_feed, read_progress
from cubeflow.plans.full_run import STREAM_PAYMENT, run_capture
from cubeflow.plans.stream import stream_trips_to_archive
from cubeflow.presets import LOCATION_CUBE, PAYMENT_CUBE
from cubeflow.schema import TRIP_COLUMNS
from cubeflow.sources.feed import message_file_stream
from cubeflow.streaming import feed_run
from cubeflow.streaming.committed import CommittedTables
from tests.compare import assert_same_rows

SPECS = [PAYMENT_CUBE, LOCATION_CUBE]


def rows(frame):
    return [tuple(r) for r in frame.collect()], frame.columns


@pytest.mark.parametrize("failing", ["rejects", "keyed_trips", "cube_location"])
def test_a_failure_between_two_writes_loses_and_doubles_nothing(spark, sf001, monkeypatch, failing):
    work = tempfile.mkdtemp(prefix="cubeflow-failure-")
    tables = CommittedTables(f"{work}/tables")
    feed, log = read_feed(spark, sf001), read_progress(spark, sf001)
    run = lambda: feed_run.start_feed_run(message_file_stream(spark, f"{work}/feed"), tables, SPECS, log).awaitTermination()
    first = F.xxhash64("topic", "partition", "offset") % 2 == 0
    feed.where(first).coalesce(1).write.parquet(f"{work}/feed")
    run()
    seen = tables.read(spark, "archive").count()
    # Some records come a second time.
    feed.where(~first | (F.col("offset") % 5 == 0)).coalesce(1).write.mode("append").parquet(f"{work}/feed")
    write = CommittedTables.write

    def broken(self, frame, name, number):
        if name == failing:
            raise OSError("the disk is full")
        write(self, frame, name, number)

    monkeypatch.setattr(CommittedTables, "write", broken)
    with pytest.raises(Exception, match="the disk is full"):
        run()
    assert tables.read(spark, "archive").count() == seen
    monkeypatch.setattr(CommittedTables, "write", write)
    run()
    whole = run_capture(spark, sf001)
    for name in ("archive", "rejects"):
        assert_same_rows(tables.read(spark, name), rows(whole.read(spark, name)))
    assert_same_rows(feed_run.read_keyed_trips(spark, tables), rows(feed_run.read_keyed_trips(spark, whole)))
    for mode in ("replace", "accumulate"):
        same = feed_run.read_cube(spark, whole, STREAM_PAYMENT, mode)
        assert_same_rows(feed_run.read_cube(spark, tables, PAYMENT_CUBE, mode), rows(same))


def test_tables_can_be_read_before_any_data(spark):
    tables = CommittedTables(tempfile.mkdtemp(prefix="cubeflow-created-"))
    feed_run.create_tables(spark, tables, SPECS)
    assert tables.read(spark, "archive").count() == 0
    assert feed_run.read_cube(spark, tables, PAYMENT_CUBE).count() == 0


def test_faults_of_a_copy_are_found(spark, sf001):
    trips = stream_trips_to_archive(spark, sf001)
    assert find_faults(trips, trips.orderBy(F.rand(3)), TRIP_COLUMNS).count() == 0
    lost, doubled, changed = trips.orderBy("topic", "partition", "offset", "line_no").take(3)
    key = ["topic", "partition", "offset", "line_no"]
    is_row = lambda row: reduce(and_, [F.col(k) == row[k] for k in key])
    copy = trips.where(~is_row(lost)).withColumn("vendorid", F.when(is_row(changed), -1).otherwise(F.col("vendorid")))
    copy = copy.unionByName(trips.where(is_row(doubled)))
    faults = {tuple(r[k] for k in key): (r.fault, r.changed_columns) for r in find_faults(trips, copy, TRIP_COLUMNS).collect()}
    at = lambda row: tuple(row[k] for k in key)
    assert faults == {at(lost): ("lost", []), at(doubled): ("doubled", []), at(changed): ("changed", ["vendorid"])}
