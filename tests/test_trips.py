"""Travel times and usual fares against plain computations over the same trips."""

import os

import numpy as np
import pytest

from cubeflow.plans import trips
from cubeflow.plans.archive import read_archive


@pytest.fixture(params=["sf0.001", "odd"])
def source(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_travel_times_have_the_right_ranks(spark, source):
    rows = trips._travelled(read_archive(spark, source), "pulocationid", "dolocationid").toPandas()
    times = {key: group["seconds"].to_numpy() for key, group in rows.groupby(["pulocationid", "dolocationid"], dropna=False)}
    found = trips.route_travel_times(spark, source).collect()
    assert len(found) == len(times)
    for row in (r for r in found if r.pulocationid is not None and r.dolocationid is not None):
        seconds = times[row.pulocationid, row.dolocationid]
        assert row.trips == len(seconds)
        for share, value in ((0.5, row.p50_seconds), (0.9, row.p90_seconds)):
            assert value in seconds
            assert (seconds <= value).mean() >= share - 0.01 and (seconds < value).mean() <= share + 0.01


def test_usual_fares_are_the_least_squares_fit(spark, source):
    rows = trips._travelled(read_archive(spark, source), "ratecodeid", "trip_distance", "fare_amount").where("fare_amount > 0").toPandas()
    found = {r.arrival_seq: r.expected_fare for r in trips.trip_fare_scores(spark, source).collect()}
    assert len(found) == len(rows)
    for _, group in rows.dropna().groupby("ratecodeid"):
        inputs = np.column_stack([np.ones(len(group)), group["trip_distance"], group["seconds"] / 60])
        fit = inputs @ np.linalg.lstsq(inputs, group["fare_amount"], rcond=None)[0]
        assert np.allclose([found[i] for i in group["arrival_seq"]], fit, atol=1e-5)


def test_trips_that_do_not_vary_or_vary_together(spark):
    same = [(1, 2.0, 5.0, 9.0), (1, 2.0, 5.0, 11.0)]
    line = [(2, float(i), 3.0 * i, 4.0 * i + 1) for i in range(1, 5)]
    frame = spark.createDataFrame(same + line, "ratecodeid int, trip_distance double, minutes double, fare_amount double")
    fits = {r.code: r for r in trips.usual_fares(frame).collect()}
    assert (fits[1].mean_fare_amount, fits[1].by_x, fits[1].by_t) == (10.0, 0.0, 0.0)
    assert abs(fits[2].by_x + 3 * fits[2].by_t - 4) < 1e-9
