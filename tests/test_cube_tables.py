"""Tables of configured cubes exist before any data, and keep their rows."""

import datetime as dt
import os
import tempfile

import pytest

from cubeflow.operators.cubes import CubeSpec, Measure
from cubeflow.plans.config import specs_in_force
from cubeflow.plans.maintenance import cube_tables_ensure, ensure_cube_table

SPEC = CubeSpec(
    "by_zone", "tpep_pickup_datetime", ("pulocationid", "store_and_fwd_flag"),
    (Measure("sum", "passenger_count", "people"), Measure("avg", "tip_amount", "tip"), Measure("count", None, "trips")),
    cluster_desc="pulocationid",
)


def test_an_existing_table_keeps_its_rows(spark):
    root = tempfile.mkdtemp(prefix="cubeflow-ensure-")
    path = ensure_cube_table(spark, root, SPEC)
    table = spark.read.parquet(path)
    assert table.count() == 0
    assert [f.dataType.simpleString() for f in table.schema] == ["timestamp", "int", "string", "bigint", "double", "bigint"]
    spark.createDataFrame([(dt.datetime(2025, 3, 1), 7, "N", 3, 1.5, 2)], table.schema).write.mode("append").parquet(path)
    assert ensure_cube_table(spark, root, SPEC) == path
    assert spark.read.parquet(path).count() == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_columns_of_every_usable_cube(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = {
        (s.name, i, name)
        for s in specs_in_force(spark, source)
        for i, name in enumerate([s.time_column, *s.dims, *[m.alias for m in s.measures]], start=1)
    }
    first = {tuple(r) for r in cube_tables_ensure(spark, source).collect()}
    assert want and {r[:3] for r in first} == want
    assert {tuple(r) for r in cube_tables_ensure(spark, source).collect()} == first
