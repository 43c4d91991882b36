"""Parquet tables written idempotently and published atomically.

* ``write_batch_partition`` overwrites only the ``batch_id=N`` partitions a
  micro-batch produces (dynamic partition overwrite), so a retried batch
  replaces its own output and never duplicates it.
* ``publish_version`` writes a complete new version of a table into its own
  folder and then points readers at it with one small ``_CURRENT`` file,
  so readers see the old table or the new one, never half of one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def write_batch_partition(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through Hadoop's file system (any scheme)."""
    fs, p, jvm = _hadoop_fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p, _ = _hadoop_fs(spark, path)
    fs.mkdirs(p)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` in one step, over an existing file."""
    _, src, jvm = _hadoop_fs(spark, source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(src, dst, options)


def point_to(spark: SparkSession, table_root: str, version: str) -> None:
    """Make ``version`` the current one; readers see the old pointer or the new one."""
    draft = f"{table_root}/{POINTER}.{uuid.uuid4().hex}.tmp"
    write_text_file(spark, draft, version)
    replace_file(spark, draft, f"{table_root}/{POINTER}")


def publish_version(spark: SparkSession, df_writer, table_root: str) -> str:
    """Write a new version with ``df_writer(path)`` and make it current.

    The new version is complete before the pointer names it.
    """
    version = f"{table_root}/v-{uuid.uuid4().hex}"
    df_writer(version)
    point_to(spark, table_root, version)
    return version


def current_version(spark: SparkSession, table_root: str) -> str | None:
    return read_text_file(spark, f"{table_root}/{POINTER}")
