"""Topic sources: Spark's Kafka source, or captured records in Parquet.

``kafka_stream`` subscribes to a comma-separated topic list from the earliest
offset, with offsets tracked by the query's checkpoint (never auto-committed).
``message_file_stream`` replays captured records (the same columns as the
Kafka source) from a folder of Parquet files, one trigger per file, which is
how pipelines are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cubeflow.schema import MESSAGE_SCHEMA


def kafka_options(brokers: str, topics: str, max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for the trip feed."""
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topics,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_stream(spark: SparkSession, brokers: str, topics: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the topics (needs the spark-sql-kafka package)."""
    return spark.readStream.format("kafka").options(**kafka_options(brokers, topics, max_offsets_per_trigger)).load()


def message_file_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame over Parquet files of captured records, oldest first."""
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def captured_stream(spark: SparkSession, table: str, files_per_trigger: int = 256) -> DataFrame:
    """Streaming DataFrame over a captured table of topic records, one file or a folder of them.

    Spark streams a single file only if a pattern names it."""
    return message_file_stream(spark, f"{table[:-1]}[{table[-1]}]", files_per_trigger)
