"""Stored cubes: refreshed from new trips alone, chosen within a budget, and asked any question."""

import random
import tempfile
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cubeflow.operators import cubes
from cubeflow.plans import archive, history, refresh, routing, selection, sketches
from cubeflow.plans.archive import LOCATION_DAILY, read_archive, valid_pickup_rows
from cubeflow.presets import PAYMENT_CUBE, PICKUP_TS
from tests.compare import assert_same_rows


def rows(frame):
    return [tuple(r) for r in frame.collect()], frame.columns


def test_a_refresh_needs_no_older_trips(spark, sf001):
    source = tempfile.mkdtemp(prefix="cubeflow-nightly-")
    trips, log = read_archive(spark, sf001), spark.read.parquet(f"{sf001}/archive_batches.parquet")
    middle = log.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    day = F.lit(log.where(F.col("batch_id") == middle).agg(F.to_date(F.min("planned_at"))).first()[0])
    arrived = log.groupBy("batch_id").agg(F.to_date(F.min("planned_at")).alias("day"))
    for part, known in ((F.col("day") <= day, F.col("day") <= day), (F.col("day") > day, F.lit(True))):
        # The second time, the older trips are gone.
        trips.join(arrived.where(part), "batch_id", "left_semi").select(*trips.columns).write.mode("overwrite").parquet(f"{source}/trip_archive.parquet")
        log.join(arrived.where(known), "batch_id", "left_semi").write.mode("overwrite").parquet(f"{source}/archive_batches.parquet")
        logged = rows(refresh.cube_nightly_refresh(spark, source))
    assert_same_rows(refresh.cube_nightly_refresh(spark, sf001), logged)
    cube = archive.daily_location_cells(refresh.nightly_cube(spark, source).read(spark))
    whole = trips.join(arrived, "batch_id", "left_semi").select(*trips.columns)
    assert_same_rows(cube, rows(archive.daily_location_cells(archive.archive_partials(whole, LOCATION_DAILY))))


def test_added_files_alone_are_folded_into_a_stored_cube(spark, sf001):
    source = tempfile.mkdtemp(prefix="cubeflow-added-")
    path = f"{source}/trip_archive.parquet"
    trips = read_archive(spark, sf001).where("batch_id % 3 != 0")
    trips.where("batch_id % 3 = 1").write.parquet(path)
    first = archive.current_cube(spark, source, PAYMENT_CUBE)
    # A retried append repeats rows of an older file.
    trips.where("batch_id % 3 = 2 or batch_id % 2 = 0").write.mode("append").parquet(path)
    second = archive.current_cube(spark, source, PAYMENT_CUBE)
    assert first != second
    whole = archive.archive_partials(trips, PAYMENT_CUBE)
    assert_same_rows(cubes.finalize(second.read(spark), PAYMENT_CUBE), rows(cubes.finalize(whole, PAYMENT_CUBE)))


def test_any_question_is_answered_as_from_the_trips(spark, sf001):
    draw = random.Random(8)
    trips = valid_pickup_rows(read_archive(spark, sf001), ["payment_type", "pulocationid", "ratecodeid", "total_amount", "passenger_count", "trip_distance"])
    measures = ["avg_total_amount", "sum_passenger_count", "sum_trip_distance"]
    refused = 0
    for number in range(12):
        dims = tuple(draw.sample(["payment_type", "pulocationid", "ratecodeid"], draw.randrange(3)))
        where = {"ratecodeid": 1} if draw.random() < 0.5 else {}
        question = routing.Question(draw.choice(measures), draw.choice(["minute", "hour", "day", None]), dims, where)
        got = routing.answer_from_cubes(spark, sf001, {number: question})
        cube = got.first()["cube"]
        able = [spec for spec in routing.STORED_CUBES.values() if routing.can_answer(spec, question)]
        if cube is None:
            assert not able
            refused += 1
            continue
        spec = routing.STORED_CUBES[cube]
        direct = routing.answer(cubes.partials(trips, cubes.CubeSpec("q", PICKUP_TS, spec.dims, spec.measures)), spec, question)
        assert_same_rows(got.select(*direct.columns), rows(direct))
    assert 0 < refused < 12


def test_sketches_stay_within_their_bounds(spark, sf01):
    trips = valid_pickup_rows(read_archive(spark, sf01), ["payment_type", "pulocationid", "dolocationid", "total_amount"]).toPandas()
    trips["day"] = trips[PICKUP_TS].dt.date
    for row in sketches.cube_sketch_measures(spark, sf01).collect():
        group = trips[trips.day == row.pickup_date]
        group = group if row.payment_type is None else group[group.payment_type == row.payment_type]
        amounts, n = group.total_amount, len(group)
        assert row.trips == n
        for q, value in ((0.5, row.p50_total_amount), (0.9, row.p90_total_amount)):
            assert (amounts == value).any() and (amounts <= value).sum() >= (q - 0.01) * n and (amounts < value).sum() <= (q + 0.01) * n
        routes = len(group[["pulocationid", "dolocationid"]].drop_duplicates())
        assert abs(row.routes - routes) <= max(1, 0.05 * routes)


def test_chosen_cubes_save_almost_as_much_as_the_best_choice():
    draw = random.Random(1)
    for _ in range(60):
        count, unstored = 7, 1000
        sizes = [draw.randrange(1, 400) for _ in range(count)]
        reads = np.array([[s if i == j or draw.random() < 0.4 else unstored for j in range(count)] for i, s in enumerate(sizes)], float)
        saving = lambda chosen: count * unstored - (reads[list(chosen)].min(axis=0).sum() if chosen else count * unstored)
        fitting = [c for n in range(count + 1) for c in combinations(range(count), n) if sum(sizes[i] for i in c) <= 500]
        chosen = selection.choose(sizes, reads, unstored, 500)
        assert tuple(chosen) in fitting and saving(chosen) >= 0.632 * max(map(saving, fitting))


def test_selection_over_trips(spark, sf001):
    result = {(r.time_grain, tuple(r.dims)): r for r in selection.cube_selection(spark, sf001).collect()}
    trips = valid_pickup_rows(read_archive(spark, sf001), ["payment_type"]).count()
    assert len(result) == 24 and sum(r.rows for r in result.values() if r.stored) <= trips / 10
    zones = valid_pickup_rows(read_archive(spark, sf001), ["pulocationid"]).select(F.to_date(PICKUP_TS), "pulocationid").distinct().count()
    assert result["day", ("pulocationid",)].rows == zones and result["none", ()].rows == 1


@pytest.mark.parametrize("share", [0.0, 0.4, 1.0])
def test_the_cube_after_a_batch_equals_a_replay(spark, sf001, share):
    last = read_archive(spark, sf001).agg(F.percentile_approx("batch_id", share)).first()[0]
    trips = valid_pickup_rows(read_archive(spark, sf001).where(F.col("batch_id") <= last), ["payment_type", "ratecodeid", "batch_id", "total_amount", "passenger_count"])
    replay = trips.groupBy(F.to_date(PICKUP_TS), "payment_type", "ratecodeid").agg(F.count("*"), F.sum("passenger_count"))
    got = history.cube_after_batch(spark, sf001, last).drop("avg_total_amount")
    assert_same_rows(got, rows(replay), check_columns=False)
