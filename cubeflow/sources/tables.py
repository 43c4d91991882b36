"""Reading the captured Parquet tables of a source folder.

A source folder holds one ``<name>.parquet`` per table: ``trip_archive``,
``feed_messages``, ``landing_files``, ``stream_progress``, ``cube_specs`` and
any other table a job reads (``events``, ``lineitem``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))
