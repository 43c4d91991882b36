"""Replays a captured feed through the whole streaming job, and reads what it left behind.

All questions about a capture share one run: the first one starts it, later ones find
its tables. A capture that changes is run anew.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeflow.operators import cubes
from cubeflow.operators.batches import logged_batches
from cubeflow.operators.cubes import CubeSpec
from cubeflow.plans.archive import digest, files_under
from cubeflow.plans.config import specs_in_force
from cubeflow.plans.feed import read_progress
from cubeflow.presets import LOCATION_CUBE, PAYMENT_CUBE
from cubeflow.sinks.storage import shared_root
from cubeflow.sinks.tables import current_version, point_to
from cubeflow.sources.feed import captured_stream
from cubeflow.sources.tables import table_path
from cubeflow.streaming.committed import CommittedTables
from cubeflow.streaming.feed_run import KEY, create_tables, cube_table, start_feed_run
from cubeflow.streaming.window_counts import read_window_counts, start_window_counts, state_session

#: The two cubes that are always kept, under names that no configured cube takes from them.
STREAM_PAYMENT, STREAM_LOCATION = (dataclasses.replace(spec, name=f"preset-{spec.name}") for spec in (PAYMENT_CUBE, LOCATION_CUBE))


def capture_folder(spark: SparkSession, source_dir: str, job: str) -> str:
    """Where ``job`` keeps its tables for the capture as it is now."""
    files = [files_under(spark, table_path(source_dir, name)) for name in ("feed_messages", "stream_progress", "cube_specs")]
    marks = files[0].unionByName(files[1]).unionByName(files[2]).agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length")), F.count("*"))
    return f"{shared_root(spark)}/cubeflow/{job}/{digest(f'{source_dir} {marks.first()}')}"


def kept_cubes(spark: SparkSession, source_dir: str) -> list[CubeSpec]:
    return [STREAM_PAYMENT, STREAM_LOCATION, *specs_in_force(spark, source_dir)]


def run_capture(spark: SparkSession, source_dir: str) -> CommittedTables:
    """The tables of the streaming job after it has read the whole capture."""
    root = capture_folder(spark, source_dir, "captured-feeds")
    tables = CommittedTables(current_version(spark, root) or f"{root}/first")
    if tables.state(spark)["last"] < 0:
        messages = captured_stream(spark, table_path(source_dir, "feed_messages"))
        start_feed_run(messages, tables, kept_cubes(spark, source_dir), read_progress(spark, source_dir)).awaitTermination()
    return tables


def reset_capture(spark: SparkSession, source_dir: str) -> CommittedTables:
    """Gives the streaming job new, empty tables and a new checkpoint; its next run rebuilds all of them.

    The old ones leave use in one step. Their files stay until someone removes them."""
    root = capture_folder(spark, source_dir, "captured-feeds")
    tables = CommittedTables(f"{root}/{uuid.uuid4().hex}")
    create_tables(spark, tables, kept_cubes(spark, source_dir))
    point_to(spark, root, tables.root)
    return tables


def rows_by_batch(rows: DataFrame) -> DataFrame:
    """For tables that only grow: ``written`` and ``added`` rows of each batch."""
    counted = rows.groupBy("batch_id").agg(F.count("*").alias("written"))
    return counted.withColumn("added", F.col("written"))


def keys_by_batch(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For tables with one row a key: the keys that each batch wrote, and those it was the first to write."""
    batches = rows.groupBy(*keys).agg(F.collect_set("batch_id").alias("batches"))
    written = batches.select(F.array_min("batches").alias("first"), F.explode("batches").alias("batch_id"))
    return written.groupBy("batch_id").agg(F.count("*").alias("written"), F.count_if(F.col("first") == F.col("batch_id")).alias("added"))


def stream_full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every batch of the streaming job wrote to each table, and how many rows the table then held.

    Everything is counted from the tables as written; the feed is not read again."""
    tables = run_capture(spark, source_dir)
    counts = {("archive", None): rows_by_batch(tables.read(spark, "archive")), ("rejects", None): rows_by_batch(tables.read(spark, "rejects"))}
    counts["keyed_trips", None] = keys_by_batch(tables.read(spark, "keyed_trips"), KEY)
    for spec in specs_in_force(spark, source_dir):
        counts["cube", spec.name] = keys_by_batch(tables.read(spark, cube_table(spec)), cubes.cell_keys(spec))
    sink = lambda name, cube: (F.lit(name).alias("sink"), F.lit(cube).cast("string").alias("cube_name"))
    written = None
    for (name, cube), counted in counts.items():
        part = counted.select("batch_id", *sink(name, cube), "written", "added")
        written = part if written is None else written.unionByName(part)
    batches = logged_batches(read_progress(spark, source_dir), tables.read(spark, "batches"))
    every = batches.select("batch_id", F.inline(F.array(*[F.struct(*sink(*key)) for key in counts])))
    same = [every[c].eqNullSafe(written[c]) for c in ("batch_id", "sink", "cube_name")]
    rows = every.join(written, same, "left").select(every["*"], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("written", "added")])
    # One row for each batch, as in the log.
    so_far = Window.partitionBy("sink", "cube_name").orderBy("batch_id")
    return rows.select("batch_id", "sink", "cube_name", "written", F.sum("added").over(so_far).alias("stored"))


def stream_window_counts_live(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per ten minutes and pickup zone as the stateful stream left them, with the batch that last changed each window."""
    checkpoint = f"{capture_folder(spark, source_dir, 'window-counts')}/_checkpoint"
    session = state_session(spark)
    messages = captured_stream(session, table_path(source_dir, "feed_messages"))
    start_window_counts(messages, read_progress(session, source_dir), checkpoint).awaitTermination()
    return read_window_counts(spark, checkpoint)
