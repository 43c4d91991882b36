"""The whole streaming job over a topic feed: archive, rejects, keyed trips and every cube.

One trigger may read records of many logged batches; ``batch_id`` is a column of every table.
Cubes hold partials for each cell and batch, so both merge modes can be read from them.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cubeflow.functions.timeparse import parse_instant
from cubeflow.operators import cubes
from cubeflow.operators.batches import assign_batches
from cubeflow.operators.cubes import CELL_TIME, CubeSpec
from cubeflow.operators.records import distinct_records, parse_feed, rejected_lines, valid_trips
from cubeflow.operators.upsert import latest_per_key
from cubeflow.presets import PICKUP_TS
from cubeflow.schema import LINE_KEY, MESSAGE_SCHEMA, RECORD_KEY, TRIP_COLUMNS
from cubeflow.streaming.committed import CommittedTables

KEY = ["total_amount", PICKUP_TS]
ARRIVAL = ["batch_id", "timestamp", *LINE_KEY]


def cube_table(spec: CubeSpec) -> str:
    return f"cube_{spec.name}"


def parsed_rows(records: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """What a micro-batch writes to the tables that come from its records."""
    trips = valid_trips(lines).withColumn(PICKUP_TS, parse_instant("tpep_pickup_datetime"))
    return {
        "batches": records.groupBy("batch_id").agg(F.count("*").alias("records")),
        "rejects": rejected_lines(lines).select(*ARRIVAL, "line", "reason"),
        "archive": trips.select(*TRIP_COLUMNS, PICKUP_TS, *ARRIVAL),
    }


def by_pickup(spec: CubeSpec) -> CubeSpec:
    """The cube over the pickup time that the archive holds as an instant, where it would parse the text again."""
    return dataclasses.replace(spec, time_column=PICKUP_TS) if spec.time_column == "tpep_pickup_datetime" else spec


def derived_rows(trips: DataFrame, specs: list[CubeSpec]) -> dict[str, DataFrame]:
    """What it writes to the tables that come from the trips it has archived."""
    rest = [c for c in trips.columns if c not in (*KEY, "batch_id")]
    keyed = latest_per_key(trips, [*KEY, "batch_id"], ARRIVAL, rest)
    return {"keyed_trips": keyed} | {
        cube_table(spec): cubes.partials(trips, by_pickup(spec), "batch_id").where(F.col(CELL_TIME).isNotNull()) for spec in specs
    }


def same_cells(specs: list[CubeSpec]) -> dict[str, str]:
    """Tables of cubes that hold the same partials as the table of an earlier cube, and that table."""
    first, same = {}, {}
    for spec in specs:
        cells = (by_pickup(spec).time_column, spec.time_grain, spec.dims, spec.measures)
        if first.setdefault(cells, cube_table(spec)) != cube_table(spec):
            same[cube_table(spec)] = first[cells]
    return same


def new_records(records: DataFrame, tables: CommittedTables, read: dict[str, int]) -> tuple[DataFrame, dict[str, int]]:
    """The records that no earlier micro-batch wrote, and the highest offset of each topic partition.

    Only when offsets reach back behind those read before are stored rows looked up."""
    spark = records.sparkSession
    spans = records.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    back = [s.first for s in spans if s.first <= read.get(f"{s.topic}/{s.partition}", -1)]
    if back:
        stored = [tables.read(spark, name).where(F.col("offset") >= min(back)).select(*RECORD_KEY) for name in ("archive", "rejects")]
        records = records.join(stored[0].unionByName(stored[1]).distinct(), RECORD_KEY, "left_anti")
    return records, read | {k: max(s.last, read.get(k, -1)) for s in spans for k in [f"{s.topic}/{s.partition}"]}


def write_micro_batch(messages: DataFrame, number: int, tables: CommittedTables, specs: list[CubeSpec], log: DataFrame | None = None) -> None:
    """Writes one trigger's records to every table, then lets all of it count at once.

    ``log`` gives the batches that offsets belong to; without one, the trigger is the batch."""
    spark = messages.sparkSession
    state = tables.state(spark)
    if number <= state["last"]:
        return
    # Copies of a record do not change the offsets; they leave once, after the look at those.
    records, offsets = new_records(messages, tables, state["offsets"])
    records = distinct_records(records)
    records = assign_batches(records, log) if log is not None else records.withColumn("batch_id", F.lit(number).cast("long"))
    lines = parse_feed(records).persist()
    try:
        for name, rows in parsed_rows(records, lines).items():
            tables.write(rows, name, number)
    finally:
        lines.unpersist()
    rows, same = derived_rows(tables.part(spark, "archive", number), specs), same_cells(specs)
    tables.write_all({name: frame for name, frame in rows.items() if name not in same}, number)
    tables.write_all({name: tables.part(spark, other, number) for name, other in same.items()}, number)
    tables.commit(spark, number, offsets)


def create_tables(spark: SparkSession, tables: CommittedTables, specs: list[CubeSpec]) -> None:
    """Every table, readable while it is empty."""
    records = spark.createDataFrame([], MESSAGE_SCHEMA).withColumn("batch_id", F.lit(0).cast("long")).drop("key")
    rows = parsed_rows(records, parse_feed(records))
    rows |= derived_rows(spark.createDataFrame([], rows["archive"].schema), specs)
    for name, frame in rows.items():
        tables.create(spark, name, frame.schema)


def start_feed_run(
    messages: DataFrame, tables: CommittedTables, specs: list[CubeSpec], log: DataFrame | None = None, trigger: str | None = None
) -> StreamingQuery:
    """The job over a stream of topic records; without a ``trigger`` interval it stops when it has caught up."""
    create_tables(messages.sparkSession, tables, specs)
    write = lambda batch, number: write_micro_batch(batch, number, tables, specs, log)
    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", tables.checkpoint)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def read_cube(spark: SparkSession, tables: CommittedTables, spec: CubeSpec, mode: str | None = None) -> DataFrame:
    """The cube under a merge mode, by default its own."""
    parts = tables.read(spark, cube_table(spec))
    mode = mode or spec.merge
    if mode == "replace":
        # Two triggers may each have read a part of one batch.
        keys = [*cubes.cell_keys(spec), "batch_id"]
        parts = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in spec.partial_columns()])
    return cubes.finalize(cubes.merge_partials(parts, spec, mode), spec)


def read_keyed_trips(spark: SparkSession, tables: CommittedTables) -> DataFrame:
    """One trip for each total amount and pickup time: the last arrival."""
    return latest_per_key(tables.read(spark, "keyed_trips"), KEY, ARRIVAL)
