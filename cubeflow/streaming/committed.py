"""Tables that one stream fills together, so that readers see a micro-batch in all of them or in none.

A micro-batch writes its own part of every table. Then one small file is replaced that
says how far all tables count. Readers leave out what lies beyond it: the parts of a batch
that is still being written, or that failed between two tables. When Spark runs such a
batch again, its parts are overwritten.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cubeflow.sinks.tables import current_version, path_exists, point_to, write_batch_partition

PART = "micro_batch"
SIDE_BY_SIDE = 4


@dataclass(frozen=True)
class CommittedTables:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def state(self, spark: SparkSession) -> dict:
        """``last``, the last micro-batch that counts, and ``offsets``, the highest one read of each topic partition."""
        text = current_version(spark, self.root)
        return json.loads(text) if text else {"last": -1, "offsets": {}}

    def commit(self, spark: SparkSession, last: int, offsets: dict[str, int]) -> None:
        point_to(spark, self.root, json.dumps({"last": last, "offsets": offsets}))

    def create(self, spark: SparkSession, name: str, schema: StructType) -> None:
        """An empty table, unless there is one already."""
        path = f"{self.root}/{name}/{PART}=-1"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def write(self, frame: DataFrame, name: str, micro_batch: int) -> None:
        write_batch_partition(frame.withColumn(PART, F.lit(micro_batch)), f"{self.root}/{name}", [PART])

    def write_all(self, rows: dict[str, DataFrame], micro_batch: int) -> None:
        """Several tables side by side: each write alone would leave most of a cluster idle."""
        with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
            list(pool.map(lambda name: self.write(rows[name], name, micro_batch), rows))

    def part(self, spark: SparkSession, name: str, micro_batch: int) -> DataFrame:
        """What one micro-batch has written, before or after it counts."""
        return spark.read.parquet(f"{self.root}/{name}").where(F.col(PART) == micro_batch).drop(PART)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        rows = spark.read.parquet(f"{self.root}/{name}")
        return rows.where(F.col(PART) <= self.state(spark)["last"]).drop(PART)
