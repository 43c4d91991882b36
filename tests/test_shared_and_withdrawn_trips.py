"""Shared rides against every possible pairing, withdrawals that stop half way, and replayed files."""

import datetime as dt
import random
import tempfile
from functools import lru_cache

import pytest
from cubeflow.plans import withdrawal
from cubeflow.plans.archive import daily_location_cells, archive_partials, LOCATION_DAILY
from cubeflow.plans.trips import shared_rides
from tests.compare import assert_same_rows

START = dt.datetime(2025, 1, 1, 23, 50)


def most_pairs(times):
    """Tries every pairing."""

    @lru_cache(None)
    def best(left):
        if len(left) < 2:
            return 0
        first, rest = left[0], left[1:]
        paired = [1 + best(rest[:i] + rest[i + 1 :]) for i, t in enumerate(rest) if abs(t - first) <= 300]
        return max([best(rest), *paired])

    return best(tuple(times))


def test_shared_rides_equal_the_best_pairing(spark):
    rng = random.Random(3)
    routes = {i: [rng.choice([0, 150, 299.5, 300, 600]) + rng.randrange(0, 1500, 50) for _ in range(rng.randrange(1, 9))] for i in range(60)}
    routes[60], routes[61], routes[62] = [0, 300, 600.000001], [0, 300.000001], [0] * 7
    rows = [(i, None if i % 2 else 5, START + dt.timedelta(seconds=t)) for i, times in routes.items() for t in times]
    found = shared_rides(spark.createDataFrame(rows, "pulocationid int, dolocationid int, pickup timestamp"))
    assert {r.pulocationid: (r.trips, r.shared_rides) for r in found.collect()} == {i: (len(t), most_pairs(t)) for i, t in routes.items()}


def test_a_withdrawal_that_stops_half_way_is_finished_once(spark, sf001, monkeypatch):
    held = withdrawal.ArchiveWithCube(tempfile.mkdtemp(prefix="cubeflow-withdrawal-"), sf001)
    publish = withdrawal.publish_version

    def broken(*args):
        raise OSError("the disk is full")

    monkeypatch.setattr(withdrawal, "publish_version", broken)
    with pytest.raises(OSError):
        held.withdraw(spark, 4)
    monkeypatch.setattr(withdrawal, "publish_version", publish)
    assert held.withdraw(spark, 4).count() > 0
    version, cube = held.archive_version(spark), held.cube(spark)
    archive = spark.read.parquet(version)
    assert archive.where("vendorid = 4").isEmpty() and archive.count() > 0
    rebuilt = daily_location_cells(archive_partials(archive, LOCATION_DAILY))
    assert_same_rows(held.cells(spark), ([tuple(r) for r in rebuilt.collect()], rebuilt.columns))
    # Once more, and for a vendor without trips: nothing changes.
    assert held.withdraw(spark, 4).isEmpty() and held.withdraw(spark, -1).isEmpty()
    assert (held.archive_version(spark), held.cube(spark)) == (version, cube)
