"""What streams keep from batch to batch ends up as the jobs over the whole capture compute it."""

import os
import tempfile

from pyspark.sql import functions as F

from cubeflow.plans import full_run
from cubeflow.plans import stream as stream_jobs
from cubeflow.plans.feed import read_feed, read_progress
from cubeflow.sources.feed import message_file_stream
from cubeflow.streaming import watermarked, window_counts
from tests.compare import assert_same_rows
from tests.replay import write_feed_batches


def rows(frame):
    return [tuple(r) for r in frame.collect()], frame.columns


def test_watermarked_cube_stream(spark, sf001):
    work = tempfile.mkdtemp(prefix="cubeflow-watermarked-")
    ids = write_feed_batches(spark, sf001, f"{work}/messages", distinct=True)
    messages = message_file_stream(spark, f"{work}/messages")
    watermarked.start_watermarked_cube(messages, f"{work}/cube", f"{work}/checkpoint", available_now=True).awaitTermination()
    want = rows(stream_jobs.watermarked_payment_cube(spark, sf001))
    assert_same_rows(watermarked.read_watermarked_cube(spark, f"{work}/cube"), want)
    last = spark.read.parquet(f"{work}/messages/batch-{ids[-1]:06d}.parquet")
    watermarked.add_batch(last, len(ids) - 1, f"{work}/cube")
    assert_same_rows(watermarked.read_watermarked_cube(spark, f"{work}/cube"), want)


def test_window_counts_outlive_a_restart_and_redelivery(spark, sf001):
    """The feed comes in two halves with a restart between them; the second half repeats a part of the first."""
    work = tempfile.mkdtemp(prefix="cubeflow-windows-")
    feed, half = read_feed(spark, sf001), F.xxhash64("topic", "partition", "offset") % 2
    session = window_counts.state_session(spark)
    for part in (feed.where(half == 0), feed.where((half != 0) | (F.col("offset") % 3 == 0))):
        part.coalesce(1).write.mode("append").parquet(f"{work}/messages")
        messages = message_file_stream(session, f"{work}/messages")
        window_counts.start_window_counts(messages, read_progress(session, sf001), f"{work}/checkpoint").awaitTermination()
    got = window_counts.read_window_counts(spark, f"{work}/checkpoint")
    assert_same_rows(got, rows(full_run.stream_window_counts_live(spark, sf001)))
    assert any("rocksdb" in f or f.endswith(".zip") for _, _, files in os.walk(f"{work}/checkpoint/state") for f in files)
