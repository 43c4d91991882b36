"""Six hand-computed trips in three micro-batches: overwrite versus accumulate."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cubeflow.presets import LOCATION_CUBE, PAYMENT_CUBE
from cubeflow.streaming import tables as T
from cubeflow.streaming.pipeline import process_feed_batch
from tests.test_parsing import HEADER

BATCH0 = [
    HEADER,
    "1,2016-01-01 00:00:01,2016-01-01 00:10:00,1,2.0,1,N,100,200,1,8.0,0.5,0.5,0.7,0,0.3,10.0",
    "2,2016-01-01 00:00:01,2016-01-01 00:20:00,2,4.0,1,N,100,201,1,16.0,0.5,0.5,2.7,0,0.3,20.0",
    "1,2016-01-01 00:00:01,2016-01-01 00:05:00,3,.5,1,N,100,200,2,4.7,0.5,0.5,0,0,0.3,6.0",
    "2,2016-01-01 00:00:02,2016-01-01 00:40:00,1,18.0,2,Y,132,230,1,52.0,0,0.5,7.2,0,0.3,60.0",
]
BATCH1 = [HEADER]
BATCH2 = [
    "1,2016-01-01 00:00:01,2016-01-01 00:45:00,4,12.0,1,N,100,202,1,50.0,0.5,0.5,8.7,0,0.3,60.0",
    "2,2016-01-01 00:00:01,2016-01-01 00:07:00,1,1.5,1,N,102,200,2,8.7,0.5,0.5,0,0,0.3,10.0",
]
T1 = dt.datetime(2016, 1, 1, 0, 0, 1)
T2 = dt.datetime(2016, 1, 1, 0, 0, 2)


@pytest.fixture(scope="module")
def golden(spark):
    tables = T.PipelineTables(os.path.join(tempfile.mkdtemp(prefix="cubeflow-golden-"), "tables"))
    reports = []
    offset = 0
    for b, lines in enumerate([BATCH0, BATCH1, BATCH2]):
        # Batch 0 arrives as two records, the first with a trailing newline.
        chunks = [lines[:3], lines[3:]] if b == 0 else [lines]
        recs = []
        for c in chunks:
            payload = ("\n".join(c) + ("\n" if b == 0 and c is chunks[0] else "")).encode()
            recs.append((None, payload, "yellow", 0, offset, dt.datetime(2016, 1, 1, 0, 1)))
            offset += 1
        df = spark.createDataFrame(
            recs, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
        )
        reports.append(process_feed_batch(df, b, tables))
    return spark, tables, reports


def _cells(df, dims):
    return {tuple(r[d] for d in dims): tuple(r[len(dims):]) for r in df.orderBy(*dims).collect()}


def test_batch_counts(golden):
    _, _, reports = golden
    assert [r["rows"] for r in reports] == [4, 0, 2]
    assert reports[0]["payment_cells"] == 3 and reports[0]["location_cells"] == 2
    assert reports[1]["payment_cells"] == 0


def test_archive_rows(golden):
    spark, tables, _ = golden
    assert spark.read.parquet(tables.archive).count() == 6


def test_payment_cube(golden):
    spark, tables, _ = golden
    dims = ["tpep_pickup_datetime", "payment_type", "ratecodeid"]
    rep = _cells(T.read_cube(spark, tables, PAYMENT_CUBE, "replace"), dims)
    acc = _cells(T.read_cube(spark, tables, PAYMENT_CUBE, "accumulate"), dims)
    assert rep == {(T1, 1, 1): (60.0, 4), (T1, 2, 1): (10.0, 1), (T2, 1, 2): (60.0, 1)}
    assert acc == {(T1, 1, 1): (30.0, 7), (T1, 2, 1): (8.0, 4), (T2, 1, 2): (60.0, 1)}


def test_location_cube(golden):
    spark, tables, _ = golden
    dims = ["tpep_pickup_datetime", "pulocationid", "ratecodeid"]
    rep = _cells(T.read_cube(spark, tables, LOCATION_CUBE, "replace"), dims)
    acc = _cells(T.read_cube(spark, tables, LOCATION_CUBE, "accumulate"), dims)
    assert rep == {(T1, 100, 1): (12.0, 60.0), (T1, 102, 1): (1.5, 10.0), (T2, 132, 2): (18.0, 60.0)}
    assert acc == {(T1, 100, 1): (18.5, 24.0), (T1, 102, 1): (1.5, 10.0), (T2, 132, 2): (18.0, 60.0)}


def test_keyed_table(golden):
    spark, tables, _ = golden
    keyed = T.read_keyed(spark, tables)
    assert keyed.count() == 5
    winner = keyed.where((F.col("total_amount") == 10.0) & (F.col("tpep_pickup_datetime") == F.lit(T1))).first()
    assert winner["pulocationid"] == 102


def test_fail_policy_stops_before_writing(spark):
    from cubeflow.streaming.pipeline import RejectedLineError

    tables = T.PipelineTables(os.path.join(tempfile.mkdtemp(prefix="cubeflow-fail-"), "tables"))
    bad = BATCH0[1].replace(",1,N,", ",1.0,N,")  # made-up malformed line: a decimal in an integer field
    df = spark.createDataFrame(
        [(None, (BATCH0[2] + "\n" + bad).encode(), "yellow", 0, 0, dt.datetime(2016, 1, 1))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    with pytest.raises(RejectedLineError):
        process_feed_batch(df, 0, tables, on_error="fail")
    assert not os.path.exists(tables.archive)
    report = process_feed_batch(df, 0, tables)
    assert report["rows"] == 1 and report["rejects"] == 1


def test_configured_cubes_maintained_per_batch_equal_one_shot(spark, sf001):
    """Cubes from the configuration kept batch by batch equal one build over all rows."""
    from cubeflow.operators import cubes
    from cubeflow.operators.records import parse_feed, valid_trips
    from cubeflow.plans import config

    specs = tuple(config.specs_in_force(spark, sf001))
    tables = T.PipelineTables(os.path.join(tempfile.mkdtemp(prefix="cubeflow-specs-"), "tables"))
    batches = []
    for b, lines in enumerate([BATCH0, BATCH1, BATCH2]):
        df = spark.createDataFrame(
            [(None, "\n".join(lines).encode(), "yellow", 0, b, dt.datetime(2016, 1, 1, 0, 1))],
            "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
        )
        process_feed_batch(df, b, tables, specs=specs)
        batches.append(df.withColumn("batch_id", F.lit(b).cast("long")))
    every = batches[0].unionByName(batches[1]).unionByName(batches[2])
    trips = valid_trips(parse_feed(every))
    for spec in specs:
        got = T.read_cube(spark, tables, spec, spec.merge)
        want = cubes.finalize(cubes.build(trips, spec, spec.merge), spec)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, spec.name


@pytest.mark.parametrize("mode", ["replace", "accumulate"])
def test_compacted_cube_reads_the_same(spark, mode):
    """Compacting between batches changes nothing a reader sees."""
    tables = T.PipelineTables(os.path.join(tempfile.mkdtemp(prefix="cubeflow-compact-"), "tables"))
    recs = []
    for b, lines in enumerate([BATCH0, BATCH1, BATCH2]):
        df = spark.createDataFrame(
            [(None, "\n".join(lines).encode(), "yellow", 0, b, dt.datetime(2016, 1, 1, 0, 1))],
            "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
        )
        recs.append(df)
    process_feed_batch(recs[0], 0, tables)
    process_feed_batch(recs[1], 1, tables)
    T.compact_cube_table(spark, tables, PAYMENT_CUBE, mode)
    process_feed_batch(recs[2], 2, tables)
    # A retried batch already held by the compacted version is not counted twice.
    process_feed_batch(recs[0], 0, tables)
    dims = ["tpep_pickup_datetime", "payment_type", "ratecodeid"]
    got = _cells(T.read_cube(spark, tables, PAYMENT_CUBE, mode), dims)
    if mode == "replace":
        assert got == {(T1, 1, 1): (60.0, 4), (T1, 2, 1): (10.0, 1), (T2, 1, 2): (60.0, 1)}
    else:
        assert got == {(T1, 1, 1): (30.0, 7), (T1, 2, 1): (8.0, 4), (T2, 1, 2): (60.0, 1)}
    T.compact_cube_table(spark, tables, PAYMENT_CUBE, mode)
    assert _cells(T.read_cube(spark, tables, PAYMENT_CUBE, mode), dims) == got
