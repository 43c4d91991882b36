"""Helpers that the jobs of this package share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cubeflow.sinks.storage import run_folder

#: The characters that separate words, as a character class of regular expressions.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to the cluster's shared folder and read back.

    Later steps then read files instead of computing it again, also when an
    executor is lost."""
    path = run_folder(frame.sparkSession, job)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def computed_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that Spark computes once a row, however often later columns use them."""
    return frame.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def with_doc(docs: DataFrame, more: str) -> StructType:
    """A schema with the whole rows of ``docs`` as struct ``doc``, then the columns ``more``.

    Inside one struct, no column of the input can clash with a job's own."""
    return StructType([*StructType().add("doc", docs.schema).fields, *StructType.fromDDL(more).fields])


def carried(docs: DataFrame, columns: Sequence[str] | None) -> Column:
    """The struct ``doc`` with some columns of ``docs`` (all by default), so that joins do not
    move texts that nobody reads."""
    return F.struct(*[F.col(f"doc.`{c}`").alias(c) for c in columns or docs.columns]).alias("doc")


def set_aside(docs: DataFrame, **more: Column) -> tuple[DataFrame, Column]:
    """The columns of ``docs`` under numbered names with the columns ``more`` added, and a
    struct ``doc`` that gives the input columns their own names back."""
    frame = docs.select(*[F.col(f"`{c}`").alias(f"doc_{i}") for i, c in enumerate(docs.columns)], *[c.alias(n) for n, c in more.items()])
    return frame, F.struct(*[F.col(f"doc_{i}").alias(c) for i, c in enumerate(docs.columns)]).alias("doc")


def row_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, range]]:
    """Each batch of a task with a number for each row, unique in the whole job."""
    context = TaskContext.get()
    number = (context.partitionId() if context else 0) << 40
    for batch in batches:
        yield batch, range(number, number + len(batch))
        number += len(batch)
