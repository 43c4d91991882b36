"""The streaming pipelines leave the same tables as the batch jobs compute."""

import os
import shutil
import tempfile

import pytest
from cubeflow.plans import stream as stream_jobs
from cubeflow.presets import LOCATION_CUBE, PAYMENT_CUBE
from cubeflow.schema import TRIP_COLUMNS
from cubeflow.streaming import tables as T
from cubeflow.streaming.pipeline import process_feed_batch, run_captured_pipeline
from tests.compare import assert_same_rows
from tests.replay import write_feed_batches


def rows(df):
    return [tuple(r) for r in df.collect()], list(df.columns)


@pytest.fixture(scope="module")
def fed(spark, sf001):
    work = tempfile.mkdtemp(prefix="cubeflow-stream-")
    msgs = os.path.join(work, "messages")
    ids = write_feed_batches(spark, sf001, msgs)
    tables = T.PipelineTables(os.path.join(work, "tables"))
    q = run_captured_pipeline(spark, msgs, tables.root, available_now=True)
    q.awaitTermination(600)
    assert q.exception() is None
    yield spark, sf001, tables, ids, work


def test_archive_equals_batch_job(fed):
    spark, src, tables, _, _ = fed
    got = spark.read.parquet(tables.archive).select(*TRIP_COLUMNS, "batch_id", "topic", "partition", "offset", "line_no")
    assert_same_rows(got, rows(stream_jobs.stream_trips_to_archive(spark, src)))


def test_rejects_equal_batch_job(fed):
    spark, src, tables, _, _ = fed
    got = spark.read.parquet(tables.rejects).select("topic", "partition", "offset", "line_no", "batch_id", "line", "reason")
    assert_same_rows(got, rows(stream_jobs.stream_rejects(spark, src)))


@pytest.mark.parametrize("mode", ["replace", "accumulate"])
def test_cubes_equal_batch_jobs(fed, mode):
    spark, src, tables, _, _ = fed
    for spec, job in [
        (PAYMENT_CUBE, getattr(stream_jobs, f"stream_payment_cube_{mode}")),
        (LOCATION_CUBE, getattr(stream_jobs, f"stream_location_cube_{mode}")),
    ]:
        assert_same_rows(T.read_cube(spark, tables, spec, mode), rows(job(spark, src)))


def test_keyed_table_equals_batch_job(fed):
    spark, src, tables, _, _ = fed
    want = stream_jobs.raw_keyed_upsert(spark, src)
    got = T.read_keyed(spark, tables).select(*want.columns)
    assert_same_rows(got, rows(want))


def test_batch_reports_equal_batch_job(fed):
    spark, src, tables, _, _ = fed
    assert_same_rows(T.read_reports(spark, tables), rows(stream_jobs.stream_batch_report(spark, src)))


def test_retried_batch_changes_nothing(fed):
    spark, src, tables, ids, work = fed
    before = T.read_cube(spark, tables, PAYMENT_CUBE, "accumulate").collect()
    archived = spark.read.parquet(tables.archive).count()
    # Run one batch again, as Spark does after a failure between its writes.
    b = ids[1]
    batch = spark.read.parquet(os.path.join(work, "messages", f"batch-{b:06d}.parquet"))
    process_feed_batch(batch, b, tables)
    assert spark.read.parquet(tables.archive).count() == archived
    after = T.read_cube(spark, tables, PAYMENT_CUBE, "accumulate")
    assert_same_rows(after, ([tuple(r) for r in before], list(after.columns)))


def test_restart_resumes_without_loss_or_duplicates(spark, sf001, fed):
    _, _, full, ids, _ = fed
    work = tempfile.mkdtemp(prefix="cubeflow-restart-")
    src_msgs = os.path.join(work, "all")
    write_feed_batches(spark, sf001, src_msgs)
    live = os.path.join(work, "live")
    os.makedirs(live)
    files = sorted(os.listdir(src_msgs))
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy2(os.path.join(src_msgs, f), live)
    tables = T.PipelineTables(os.path.join(work, "tables"))
    q = run_captured_pipeline(spark, live, tables.root, available_now=True)
    q.awaitTermination(600)
    for f in files[half:]:
        shutil.copy2(os.path.join(src_msgs, f), live)
    q = run_captured_pipeline(spark, live, tables.root, available_now=True)
    q.awaitTermination(600)
    a = spark.read.parquet(tables.archive).select(*TRIP_COLUMNS, "batch_id", "offset", "line_no")
    b = spark.read.parquet(full.archive).select(*TRIP_COLUMNS, "batch_id", "offset", "line_no")
    assert_same_rows(a, rows(b))
