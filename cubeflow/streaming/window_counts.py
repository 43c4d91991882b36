"""Trips in ten-minute windows, counted by a stateful stream and read from its state.

The counts live in Spark's RocksDB state store under the query's checkpoint. Each trigger
changes only the windows that its trips fall into. Whoever asks reads the store; no table
of results and no second count is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cubeflow.functions.money import cents
from cubeflow.functions.timeparse import floor_to, parse_instant
from cubeflow.operators.batches import assign_batches
from cubeflow.operators.records import RECORD_COLUMNS, parse_feed, valid_trips
from cubeflow.schema import RECORD_KEY

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def state_session(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state in RocksDB; the caller's settings stay as they are."""
    session = spark.newSession()
    session.conf.set(PROVIDER, ROCKSDB)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    return session


def start_window_counts(
    messages: DataFrame, log: DataFrame, checkpoint: str, trigger: str | None = None, redelivered: bool = True
) -> StreamingQuery:
    """Counts the trips of a stream of topic records by window, pickup zone and batch.

    ``messages`` come from a session of :func:`state_session`. With ``redelivered``, the
    state also holds the key of every record, so that a copy counts once whenever it comes;
    a source that gives each offset once, such as Kafka, needs no such keys. Without a
    ``trigger`` interval the query stops when it has caught up."""
    records = messages.select(*RECORD_COLUMNS)
    records = records.dropDuplicates(RECORD_KEY) if redelivered else records
    trips = valid_trips(parse_feed(assign_batches(records, log)))
    window = floor_to(parse_instant("tpep_pickup_datetime"), "ten_minutes").alias("window_start")
    counts = trips.groupBy(window, "pulocationid", "batch_id").agg(
        F.count("*").alias("trips"), F.sum((cents("total_amount") * 100).cast("long")).alias("cents")
    )
    writer = counts.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def read_window_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts as the last trigger left them, over all batches of each window and zone."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    counting = operators.where("operatorName = 'stateStoreSave'").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", counting).load(checkpoint)
    names = ["window_start", "pulocationid", "batch_id"]
    keys = [F.col("key").getField(field.name).alias(name) for field, name in zip(state.schema["key"].dataType, names)]
    values = [F.col("value").getField(field.name).alias(name) for field, name in zip(state.schema["value"].dataType, ["trips", "cents"])]
    return state.select(*keys, *values).groupBy("window_start", "pulocationid").agg(
        F.sum("trips").alias("trips"),
        (F.sum("cents") / 100).alias("sum_total_amount"),
        F.count("*").alias("batches"),
        F.max("batch_id").alias("last_batch_id"),
    )
