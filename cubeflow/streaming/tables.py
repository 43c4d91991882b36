"""Where a pipeline keeps its tables, and how to read them back.

Every table is partitioned by ``batch_id`` and each micro-batch overwrites
only its own partitions, so a retried batch replaces its output instead of
adding to it.  Cube tables hold per-batch cell partials (sums and counts);
the keyed table holds each batch's rows.  Reading merges them: the newest
batch per cell or key (``replace``), or the sum of all batches
(``accumulate``).

A batch report is the last thing a batch writes, so compaction takes only
batches that have one: a batch still being written is read from its own
folders until it is complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeflow.operators import cubes
from cubeflow.operators.cubes import CubeSpec
from cubeflow.operators.upsert import latest_per_key
from cubeflow.presets import PICKUP_TS
from cubeflow.schema import TRIP_SCHEMA
from cubeflow.sinks import cube_store
from cubeflow.sinks.tables import current_version, make_dirs, publish_version

REPORT_SCHEMA = "rows long, rejects long, payment_cells long, location_cells long, batch_id long"


@dataclass(frozen=True)
class PipelineTables:
    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def keyed(self) -> str:
        return f"{self.root}/trip_keyed"

    @property
    def reports(self) -> str:
        return f"{self.root}/batch_reports"

    @property
    def offsets(self) -> str:
        return f"{self.root}/batch_offsets"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def cube(self, spec: CubeSpec) -> str:
        return f"{self.root}/cubes/{spec.name}"

    def ensure(self, spark: SparkSession, specs: tuple[CubeSpec, ...] = ()) -> None:
        """Create the table folders once if missing; existing rows are kept."""
        for path in [self.archive, self.rejects, self.keyed, self.reports, self.offsets, *[self.cube(s) for s in specs]]:
            make_dirs(spark, path)


def compacted_root(tables: PipelineTables, spec: CubeSpec, mode: str) -> str:
    """Each merge mode has a compacted version of its own: what one mode drops, the other needs."""
    return f"{tables.cube(spec)}_compacted_{mode}"


def partials_schema(spark: SparkSession, spec: CubeSpec) -> T.StructType:
    """The columns of a stored cube of trips, also while it has no rows."""
    trips = spark.createDataFrame([], TRIP_SCHEMA).withColumns(
        {PICKUP_TS: F.lit(None).cast("timestamp"), "batch_id": F.lit(None).cast("long")}
    )
    parts = cubes.partials(trips, spec, "batch_id").schema
    return T.StructType([*parts.fields, T.StructField(cube_store.DATE_PARTITION, T.DateType())])


def cube_partials(spark: SparkSession, tables: PipelineTables, spec: CubeSpec, mode: str) -> DataFrame:
    """Every stored partial of the cube: the compacted version, if any, plus
    the batch partials written after the newest batch it includes."""
    schema = partials_schema(spark, spec)
    version = current_version(spark, compacted_root(tables, spec, mode))
    parts = cube_store.read_cube(spark, tables.cube(spec), schema)
    if version is None:
        return parts
    compacted = cube_store.read_cube(spark, version, schema)
    newest = compacted.agg(F.max("batch_id")).first()[0]
    later = parts if newest is None else parts.where(F.col("batch_id") > F.lit(newest))
    return compacted.unionByName(later)


def read_cube(spark: SparkSession, tables: PipelineTables, spec: CubeSpec, mode: str) -> DataFrame:
    """The cube as a reader sees it after every batch so far."""
    return cubes.finalize(cubes.merge_partials(cube_partials(spark, tables, spec, mode), spec, mode), spec)


def compact_cube_table(spark: SparkSession, tables: PipelineTables, spec: CubeSpec, mode: str) -> str:
    """Merge the cube's stored partials into one partial per cell, keeping the
    newest batch id of each, and publish it as the version that readers of
    ``mode`` use.  Batch folders are left in place; readers skip those the
    version already holds.  Only batches with a report are taken, so it may
    run beside the stream."""
    finished = read_reports(spark, tables).agg(F.max("batch_id")).first()[0]
    parts = cube_partials(spark, tables, spec, mode).where(F.col("batch_id") <= F.lit(-1 if finished is None else finished))
    merged = cubes.merge_partials(parts, spec, mode, keep_batch=True)
    # Sums of sums have a wider type than what batches store.
    kinds = {f.name: f.dataType for f in partials_schema(spark, spec)}
    merged = merged.select(*[F.col(c).cast(kinds[c]).alias(c) for c in merged.columns])
    return publish_version(spark, lambda p: cube_store.write_cube(merged, p, spec), compacted_root(tables, spec, mode))


KEY = ["total_amount", "pickup_ts"]
KEY_ORDER = ["batch_id", "timestamp", "topic", "partition", "offset", "line_no"]


def read_keyed(spark: SparkSession, tables: PipelineTables) -> DataFrame:
    """One trip per (total amount, pickup instant): the last arrival."""
    rows = spark.read.parquet(tables.keyed)
    return latest_per_key(rows, KEY, KEY_ORDER).withColumnRenamed("pickup_ts", "tpep_pickup_datetime")


def read_reports(spark: SparkSession, tables: PipelineTables) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(tables.reports).select(
        "batch_id", "rows", "rejects", "payment_cells", "location_cells"
    )

