"""Cube tables: cell partials in Parquet, laid out for time-sliced reads.

Files are partitioned by the UTC date of the cell time and, inside a file,
sorted by cell time, then the dimensions (the clustering dimension
descending).  A read of one time prunes to one date folder and skips row
groups by the min/max statistics of ``cell_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeflow.functions.timeparse import utc_date
from cubeflow.operators.cubes import CELL_TIME, CubeSpec
from cubeflow.sinks.tables import write_batch_partition

DATE_PARTITION = "cell_date"
#: So many partials merge in one task within a few hundred MB.
PARTIALS_PER_SLICE = 250_000


def _laid_out(parts: DataFrame, spec: CubeSpec) -> DataFrame:
    return parts.withColumn(DATE_PARTITION, utc_date(CELL_TIME))


def write_cube(parts: DataFrame, path: str, spec: CubeSpec, in_slices: bool = False) -> str:
    """Write a whole cube (e.g. a backfill) as a new table at ``path``.

    Range partitioning on (date, time) gives each task a contiguous slice of
    time, so each date folder gets few files however skewed a dimension is.
    Parts that lie ``in_slices`` of time already are not moved again.
    """
    laid = _laid_out(parts, spec)
    (
        (laid if in_slices else laid.repartitionByRange(DATE_PARTITION, CELL_TIME))
        .sortWithinPartitions(DATE_PARTITION, *spec.cluster_order())
        .write.mode("errorifexists")
        .partitionBy(DATE_PARTITION)
        .parquet(path)
    )
    return path


def write_cube_batch(parts: DataFrame, path: str, spec: CubeSpec, by_day: bool = True) -> None:
    """Write one micro-batch's cell partials (with ``batch_id``) into the cube
    table; a retried batch overwrites its own partitions only.  Rows of one
    folder meet in one task, so each folder gets one file.

    Without ``by_day`` a batch has one folder for all its days: far fewer files
    when many batches are written at once and only read as a whole.  A batch
    much larger than others is then spread over several tasks and files."""
    if not by_day:
        write_batch_partition(parts.hint("rebalance", F.col("batch_id")), path, ["batch_id"])
        return
    laid = _laid_out(parts, spec).repartition(DATE_PARTITION, "batch_id").sortWithinPartitions(DATE_PARTITION, *spec.cluster_order())
    write_batch_partition(laid, path, [DATE_PARTITION, "batch_id"])


def read_cube(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored cube; with a ``schema``, one without rows reads as empty."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_cube_slice(spark: SparkSession, path: str, instant_micros: int) -> DataFrame:
    """Cells of one cell time (epoch microseconds): a partition-pruned read
    whose time filter reaches the Parquet scan."""
    df = read_cube(spark, path)
    day = instant_micros // 86_400_000_000
    return df.where(
        (F.col(DATE_PARTITION) == F.date_from_unix_date(F.lit(day).cast("int")))
        & (F.col(CELL_TIME) == F.timestamp_micros(F.lit(instant_micros)))
    )


def compact_cube(spark: SparkSession, path: str, spec: CubeSpec, mode: str, table_root: str) -> str:
    """Rewrite a cube table of per-batch partials as one partial per cell.

    A five-second trigger leaves thousands of batch folders a day; readers
    slow down with every folder they list.  Compaction merges them with the
    cube's own merge rule and keeps, per cell, the id of the newest batch it
    includes, so partials of later batches still merge correctly with it.
    Partials are dealt out by slices of time before they are merged, so that
    one shuffle serves both the merge and the layout of the new version.
    The new version is published only once complete.
    """
    from cubeflow.operators import cubes
    from cubeflow.sinks.tables import publish_version

    parts = read_cube(spark, path)
    slices = parts.repartitionByRange(max(parts.count() // PARTIALS_PER_SLICE, spark.sparkContext.defaultParallelism), CELL_TIME)
    compacted = cubes.merge_partials(slices, spec, mode, keep_batch=True)
    return publish_version(spark, lambda p: write_cube(compacted, p, spec, in_slices=True), table_root)
