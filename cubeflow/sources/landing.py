"""Landing folders of trip CSV files.

Files are split over tasks at newlines only, so carriage returns survive, and
lines are numbered from the line counts of a file's splits.  Files are
processed one per micro-batch, oldest modification time first; Spark's file
source remembers the files it has read in the checkpoint, so each file is read
once, also across restarts.  The schema is fixed; nothing is inferred from the
header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def file_lines(lines: DataFrame) -> DataFrame:
    """(path, modified, split_start, line) as read -> (path, modified, line_no, line) with
    1-based line numbers; an empty last line after the final newline is not a line.

    A task reads a split's lines in order, so only the counts of earlier splits are
    missing: one row per split, never the lines."""
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    splits = placed.groupBy("path", "split_start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = F.sum("_lines").over(Window.partitionBy("path").orderBy("split_start")) - F.col("_lines")
    offsets = splits.select("path", "split_start", (earlier + 1 - F.col("_first")).alias("_offset"))
    return placed.join(F.broadcast(offsets), ["path", "split_start"]).select(
        "path", "modified", (F.col("_at") + F.col("_offset")).cast("int").alias("line_no"), "line"
    )


def landing_file_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame of (path, modified, split_start, line), one row per line of new files."""
    raw = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
