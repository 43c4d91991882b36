"""A stored cube that new rows are folded into, without a look at the rows it was built from.

Cells lie in one folder for each day. A refresh reads and rewrites only the days that its
rows touch, into a new folder, and then names the folders that now count in one small file.
Readers see the cube before a refresh or after it. Replaced folders stay for readers that
still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeflow.functions.timeparse import utc_date
from cubeflow.operators import cubes
from cubeflow.operators.cubes import CELL_TIME, ROWS, CubeSpec
from cubeflow.sinks import cube_store
from cubeflow.sinks.cube_store import DATE_PARTITION
from cubeflow.sinks.tables import current_version, point_to


@dataclass(frozen=True)
class GrowingCube:
    """One version of the cube under ``root``; ``state`` names its folders.

    ``schema`` has the columns of :func:`cubeflow.operators.cubes.partials`."""

    root: str
    spec: CubeSpec
    schema: T.StructType
    state: str = '{"marker": null, "days": {}, "logs": []}'

    @classmethod
    def current(cls, spark: SparkSession, root: str, spec: CubeSpec, schema: T.StructType) -> GrowingCube:
        """The version that the last refresh left, or an empty cube."""
        state = current_version(spark, root)
        return cls(root, spec, schema, state) if state else cls(root, spec, schema)

    @property
    def marker(self):
        """How far the source was read, in the words of whoever refreshes the cube."""
        return json.loads(self.state)["marker"]

    def read(self, spark: SparkSession, days: Iterable[str] | None = None) -> DataFrame:
        """The partials of all cells, or of those of some ``days`` (UTC, yyyy-MM-dd)."""
        held = json.loads(self.state)["days"]
        folders = [held[day] for day in (held if days is None else days) if day in held]
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(*folders)

    def logs(self, spark: SparkSession, schema: str) -> DataFrame:
        """What all refreshes logged."""
        folders = json.loads(self.state)["logs"]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def refreshed(
        self, new: DataFrame, marker, log: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    ) -> GrowingCube:
        """The next version: partials of ``new`` rows added to the cells they touch.

        ``new`` may split a cell into several partials by further columns. ``log`` makes
        a table from the new partials and the partials that the cube held for their days;
        it is published in the same step as the cells."""
        spark = new.sparkSession
        folder = f"{self.root}/{uuid.uuid4().hex}"
        state = json.loads(self.state)
        schema = new.schema
        if not state["days"] and log is None and schema.names == self.schema.names:
            cube_store.write_cube(new, f"{folder}/cells", self.spec)
            cells = cube_store.read_cube(spark, f"{folder}/cells", T.StructType([*schema, T.StructField(DATE_PARTITION, T.DateType())]))
            return self._published(spark, state, folder, self._days(cells), marker)
        new.withColumn(DATE_PARTITION, utc_date(CELL_TIME)).write.partitionBy(DATE_PARTITION).parquet(f"{folder}/new")
        new = spark.read.schema(T.StructType([*schema, T.StructField(DATE_PARTITION, T.DateType())])).parquet(f"{folder}/new")
        days = self._days(new)
        held = self.read(spark, days)
        if log is not None:
            log(new.drop(DATE_PARTITION), held).write.parquet(f"{folder}/log")
            state["logs"].append(f"{folder}/log")
        if days:
            cube_store.write_cube(self._merged(held.unionByName(new.select(*self.schema.names))), f"{folder}/cells", self.spec)
        return self._published(spark, state, folder, days, marker)

    def reduced(self, old: DataFrame, marker) -> GrowingCube:
        """The next version: partials of ``old`` rows, which the cube holds, taken off again.

        Cells without rows leave the cube. ``old`` should be stored, as it is read twice."""
        spark = old.sparkSession
        folder = f"{self.root}/{uuid.uuid4().hex}"
        state = json.loads(self.state)
        days = self._days(old.select(utc_date(CELL_TIME).alias(DATE_PARTITION)))
        if days:
            minus = old.select(*cubes.cell_keys(self.spec), *[(-F.col(c)).alias(c) for c in self.spec.partial_columns()])
            left = self._merged(self.read(spark, days).unionByName(minus)).where(F.col(ROWS) > 0)
            cube_store.write_cube(left, f"{folder}/cells", self.spec)
            state["days"] = {day: path for day, path in state["days"].items() if day not in days}
            schema = T.StructType([*self.schema, T.StructField(DATE_PARTITION, T.DateType())])
            days = self._days(cube_store.read_cube(spark, f"{folder}/cells", schema))
        return self._published(spark, state, folder, days, marker)

    def _merged(self, parts: DataFrame) -> DataFrame:
        merged = cubes.merge_partials(parts, self.spec, "accumulate")
        # Sums of sums have a wider type than what is stored.
        return merged.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])

    @staticmethod
    def _days(parts: DataFrame) -> list[str]:
        return [str(row[0]) for row in parts.select(DATE_PARTITION).distinct().collect()]

    def _published(self, spark: SparkSession, state: dict, folder: str, days: list[str], marker) -> GrowingCube:
        state["days"].update({day: f"{folder}/cells/{DATE_PARTITION}={day}" for day in days})
        state["marker"] = marker
        text = json.dumps(state)
        point_to(spark, self.root, text)
        return GrowingCube(self.root, self.spec, self.schema, text)
