"""Assign captured topic records to the micro-batches of the stream's offsets log.

Each log row says that batch ``b`` read ``[start_offset, end_offset)`` of one
topic partition.  A record belongs to the batch whose range holds its offset;
records beyond every range belong to the next batch (largest logged id + 1).

This is a range join.  It is expressed as an equi-join on
``(topic, partition, block)`` where ``block = offset div B``: every range is
exploded into the blocks it touches, so each record meets only the few ranges
of its own block, and the range test becomes a filter.  ``B`` follows the
typical range length.  The range side has one row per (batch, partition,
block); it is broadcast when the log is small enough, otherwise both sides
are shuffled on the block key, which spreads a hot partition over many
blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_ranges(progress: DataFrame) -> DataFrame:
    """Distinct non-empty ranges; a batch replayed with the same ranges counts once.

    Where ranges overlap (a damaged log), an offset belongs to the range that
    starts first, so a range begins where all earlier ones have ended.  The
    window runs per topic partition over the log only, one row per batch, never
    over the records.
    """
    ranges = (
        progress.select("topic", "partition", "batch_id", "start_offset", "end_offset")
        .where(F.col("end_offset") > F.col("start_offset"))
        .distinct()
    )
    w = Window.partitionBy("topic", "partition").orderBy("start_offset", "batch_id", "end_offset")
    read_before = F.max("end_offset").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("start_offset", F.greatest("start_offset", read_before))
        .where(F.col("end_offset") > F.col("start_offset"))
    )


def _block_of(offset: Column, shift: int) -> Column:
    """Block number of an offset, ``floor(offset / 2**shift)``, exact for any
    long (an arithmetic shift)."""
    return F.shiftright(offset.cast("long"), shift)


# Largest number of log rows whose exploded ranges (about three rows per log
# row) are sent to every task as a broadcast: well under 100 MB.
BROADCAST_LOG_ROWS = 500_000


def log_stats(progress: DataFrame) -> tuple[int, int, int]:
    """(next batch id, block shift, log rows): one small aggregate over the
    log, which is metadata and far smaller than the feed.  A block holds
    ``2**shift`` offsets: the typical range length rounded up to a power of
    two."""
    row = progress.agg(
        F.max("batch_id").alias("max_batch"),
        F.avg(F.greatest(F.col("end_offset") - F.col("start_offset"), F.lit(1))).alias("avg_len"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    next_batch = 0 if row["max_batch"] is None else row["max_batch"] + 1
    avg_len = max(row["avg_len"] or 1.0, 1.0)
    return next_batch, max(0, math.ceil(math.log2(avg_len))), row["n"]


def assign_batches(records: DataFrame, progress: DataFrame) -> DataFrame:
    """Add ``batch_id`` to every record (``topic``, ``partition``, ``offset``).

    The range side is broadcast when the log has at most
    ``BROADCAST_LOG_ROWS`` rows, so the records are joined where they are
    read; a larger log is joined by shuffling both sides on the block key.
    """
    next_batch, shift, log_rows = log_stats(progress)
    ranges = distinct_ranges(progress).select(
        F.col("topic").alias("_r_topic"),
        F.col("partition").alias("_r_partition"),
        F.col("batch_id").alias("_r_batch"),
        F.col("start_offset").alias("_r_start"),
        F.col("end_offset").alias("_r_end"),
        F.explode(F.sequence(_block_of(F.col("start_offset"), shift), _block_of(F.col("end_offset") - 1, shift))).alias(
            "_r_block"
        ),
    )
    if log_rows <= BROADCAST_LOG_ROWS:
        ranges = F.broadcast(ranges)
    keyed = records.withColumn("_block", _block_of(F.col("offset"), shift))
    cond = (
        (keyed["topic"] == ranges["_r_topic"])
        & (keyed["partition"] == ranges["_r_partition"])
        & (keyed["_block"] == ranges["_r_block"])
        & (keyed["offset"] >= ranges["_r_start"])
        & (keyed["offset"] < ranges["_r_end"])
    )
    joined = keyed.join(ranges, cond, "left")
    return joined.select(
        *records.columns, F.coalesce(F.col("_r_batch"), F.lit(next_batch).cast("long")).alias("batch_id")
    )


def logged_batches(progress: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Every batch id of the log, plus the next id when records lie beyond it.

    ``records`` must already carry ``batch_id`` from :func:`assign_batches`.
    """
    ids = progress.select("batch_id").distinct()
    if records is None:
        return ids
    beyond = records.select("batch_id").distinct()
    return ids.unionByName(beyond).distinct()
