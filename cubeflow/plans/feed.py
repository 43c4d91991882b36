"""Audits of the captured topic feed and of the stream's offsets log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeflow.functions.text import comma_fields, is_header, line_kind, non_blank_line_count
from cubeflow.functions.timeparse import seconds_between, utc_date
from cubeflow.operators.batches import BROADCAST_LOG_ROWS, assign_batches
from cubeflow.operators.records import classify_lines, distinct_records, explode_lines
from cubeflow.sources.tables import read_table

FEED = "feed_messages"
PROGRESS = "stream_progress"


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, FEED)


def read_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, PROGRESS)


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return explode_lines(distinct_records(read_feed(spark, source_dir)))


def feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct record's payload split into lines, marked blank, header or data."""
    lines = _lines(spark, source_dir)
    return lines.select("topic", "partition", "offset", "line_no", "line", line_kind("line").alias("kind"))


def line_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every data line of the feed with its field count and reject reason (null if valid)."""
    classified = classify_lines(_lines(spark, source_dir))
    return classified.where(F.col("kind") == "data").select(
        "topic", "partition", "offset", "line_no", F.col("field_count").cast("int"), "reason"
    )


def header_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that look like a header (first field ``vendorid``), and whether
    the header rule drops them or they reach validation as rejects."""
    lines = feed_lines(spark, source_dir).where(F.col("kind").isin("data", "header"))
    first = F.lower(F.trim(F.get(F.split("line", ",", -1), 0)))
    counted = lines.where(first == "vendorid").groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select("line", "occurrences", is_header(comma_fields("line")).alias("dropped"))


def redelivered_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records captured more than once, with their copy count and line count."""
    m = read_feed(spark, source_dir)
    return (
        m.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"), F.max(non_blank_line_count("value")).alias("lines"))
        .where(F.col("copies") >= 2)
        .select("topic", "partition", "offset", "copies", F.col("lines").cast("int"))
    )


def feed_partition_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries, records, lines and payload bytes per topic partition and UTC day.

    First one row per record (copies counted), then per partition and day;
    both aggregates combine map-side, so a busy partition-day is not sent
    whole to one task.
    """
    m = read_feed(spark, source_dir).select(
        "topic",
        "partition",
        "offset",
        utc_date("timestamp").alias("day"),
        non_blank_line_count("value").alias("_lines"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"),
    )
    per_record = m.groupBy("topic", "partition", "offset", "day").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("_lines").alias("_lines"), F.max("_bytes").alias("_bytes")
    )
    return per_record.groupBy("topic", "partition", "day").agg(
        F.sum("_copies").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        F.sum("_lines").cast("long").alias("lines"),
        F.sum("_bytes").cast("long").alias("payload_bytes"),
    )


def progress_log_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problems in the offsets log: conflicting, reversed, gapped, overlapping
    or out-of-range batch ranges.  Windows run per topic partition over the
    log (one row per batch), never over records."""
    log = read_progress(spark, source_dir).select(
        "topic", "partition", "batch_id", "start_offset", "end_offset"
    ).distinct()
    key = ["topic", "partition", "batch_id"]
    per_batch = log.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_ranges"),
        F.min("start_offset").alias("_start"),
        F.max("end_offset").alias("_end"),
    )
    w = Window.partitionBy("topic", "partition").orderBy("batch_id")
    prev_end = F.lag("_end").over(w)
    ordered = per_batch.withColumn("_prev_end", prev_end)
    conflicting = ordered.where(F.col("_ranges") > 1).select(*key, F.lit("conflicting_ranges").alias("issue"))
    reversed_ = log.where(F.col("end_offset") < F.col("start_offset")).select(*key, F.lit("reversed").alias("issue"))
    starts = log.join(ordered.select(*key, "_prev_end"), key)
    gap = starts.where(
        (F.col("_prev_end").isNull() & (F.col("start_offset") > 0)) | (F.col("start_offset") > F.col("_prev_end"))
    ).select(*key, F.lit("gap").alias("issue"))
    overlap = starts.where(F.col("start_offset") < F.col("_prev_end")).select(*key, F.lit("overlap").alias("issue"))
    last_offset = read_feed(spark, source_dir).groupBy("topic", "partition").agg(F.max("offset").alias("_max"))
    beyond = (
        log.join(last_offset, ["topic", "partition"], "left")
        .where(F.col("end_offset") > F.coalesce(F.col("_max"), F.lit(-1)) + 1)
        .select(*key, F.lit("beyond_data").alias("issue"))
    )
    return conflicting.unionByName(reversed_).unionByName(gap).unionByName(overlap).unionByName(beyond).distinct()


def stream_resume_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where a stopped stream resumes on each partition and how much waits.

    A partition resumes after the last offset that any committed batch holds
    of it. The records are read once, as distinct offsets.
    """
    progress = read_progress(spark, source_dir)
    committed = progress.where("committed_at is not null").select("batch_id").distinct()
    last = committed.agg(F.max("batch_id")).first()[0]
    next_id = 0 if last is None else last + 1
    has_next = progress.where(F.col("batch_id") == next_id).limit(1).count() > 0
    resume = progress.join(committed, "batch_id", "left_semi").groupBy("topic", "partition").agg(F.max("end_offset").alias("_end"))
    offsets = read_feed(spark, source_dir).select("topic", "partition", "offset").distinct()
    resume_offset = F.coalesce("_end", F.lit(0).cast("long"))
    waiting = offsets.join(resume, ["topic", "partition"], "left").groupBy("topic", "partition", resume_offset.alias("resume_offset"))
    return waiting.agg(F.count_if(F.col("offset") >= resume_offset).alias("pending_records")).select(
        "topic",
        "partition",
        "resume_offset",
        F.lit(next_id if has_next else None).cast("long").alias("redo_batch_id"),
        "pending_records",
    )


def batch_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per micro-batch: its records, their time span, when it committed and
    how old its newest record was at commit."""
    progress = read_progress(spark, source_dir)
    records = assign_batches(distinct_records(read_feed(spark, source_dir), with_value=False), progress)
    per_batch = records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_record_ts"),
        F.max("timestamp").alias("last_record_ts"),
    )
    # One row per logged batch: broadcast when the log is within bounds.
    commits = progress.groupBy("batch_id").agg(F.max("committed_at").alias("committed_at"))
    if progress.count() <= BROADCAST_LOG_ROWS:
        commits = F.broadcast(commits)
    joined = per_batch.join(commits, "batch_id", "left")
    return joined.select(
        "batch_id",
        "records",
        "first_record_ts",
        "last_record_ts",
        "committed_at",
        seconds_between("committed_at", "last_record_ts").alias("lag_seconds"),
    )
