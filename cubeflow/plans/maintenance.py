"""Table maintenance: creation of configured cube tables, and an explicit reset of the streaming job's tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cubeflow.operators.cubes import CubeSpec
from cubeflow.plans.config import specs_in_force
from cubeflow.plans.full_run import kept_cubes, reset_capture, run_capture
from cubeflow.schema import TRIP_SCHEMA
from cubeflow.sinks.storage import shared_root
from cubeflow.sinks.tables import path_exists
from cubeflow.streaming.feed_run import cube_table

def cube_tables_reset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empties the tables that the streaming job fills, before a rebuild, and drops its checkpoint.

    Returns the rows of each table before and after, and the checkpoint that the next run uses."""
    old = run_capture(spark, source_dir)
    new = reset_capture(spark, source_dir)
    names = ["archive", "rejects", "keyed_trips", *[cube_table(spec) for spec in kept_cubes(spark, source_dir)]]
    rows = [(name, old.read(spark, name).count(), new.read(spark, name).count(), new.checkpoint) for name in names]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, checkpoint string")


def cube_table_schema(spec: CubeSpec) -> T.StructType:
    """The columns of a cube's table; each one's metadata says what it is for."""
    kinds = {f.name: f.dataType for f in TRIP_SCHEMA}
    schema = T.StructType().add(spec.time_column, T.TimestampType(), metadata={"role": "time", "descending": False})
    for dim in spec.dims:
        schema.add(dim, kinds[dim], metadata={"role": "dimension", "descending": dim == spec.cluster_desc})
    for m in spec.measures:
        whole = m.fn == "count" or (m.fn == "sum" and kinds[m.column] == T.IntegerType())
        schema.add(m.alias, T.LongType() if whole else T.DoubleType(), metadata={"role": "measure", "descending": False})
    return schema


def ensure_cube_table(spark: SparkSession, root: str, spec: CubeSpec) -> str:
    """The folder of the cube's table under ``root``, created empty if it is missing.

    A spec that changes gets a new table: rows of the old one do not fit it."""
    path = f"{root}/{spec.name}/{hashlib.sha256(repr(spec).encode()).hexdigest()[:12]}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([], cube_table_schema(spec)).write.mode("append").parquet(path)
    return path


def cube_tables_ensure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the table of every configured cube if it is missing, and list the columns of all
    as readers see them. Specs that cannot be used are logged and skipped."""
    root = f"{shared_root(spark)}/cubeflow/configured_cubes/{hashlib.sha256(source_dir.encode()).hexdigest()[:12]}"
    rows = []
    for spec in specs_in_force(spark, source_dir):
        fields = spark.read.parquet(ensure_cube_table(spark, root, spec)).schema.fields
        for position, f in enumerate(fields, start=1):
            kind = f.dataType.simpleString().upper()
            rows.append((spec.name, position, f.name, kind, f.metadata["role"], f.metadata["descending"]))
    return spark.createDataFrame(
        rows, "spec_name string, position int, column_name string, column_type string, role string, descending boolean"
    )
