"""Approximate jobs stay within their stated error against exact counts."""

import duckdb
import pytest

from cubeflow.plans import archive
from tests.compare import duck_rows
from cubeflow.plans.reference_sql import ARCHIVE_ROWS_CTE


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_distinct_routes_within_five_percent(spark, scale, request):
    src = request.getfixturevalue(scale)
    got = {r["pickup_date"]: r["routes"] for r in archive.distinct_routes_daily(spark, src).collect()}
    exact, _ = duck_rows(
        ARCHIVE_ROWS_CTE + "\nSELECT CAST(pickup_ts AS DATE), count(DISTINCT (pulocationid, dolocationid)) FROM rows GROUP BY 1",
        src,
    )
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_quantiles_within_one_percent_rank(spark, scale, request):
    src = request.getfixturevalue(scale)
    got = {r["pulocationid"]: r for r in archive.trip_distance_quantiles_by_zone(spark, src).collect()}
    values, _ = duck_rows(
        "SELECT pulocationid, list(trip_distance) FROM (SELECT DISTINCT * FROM trip_archive) GROUP BY 1", src
    )
    assert set(got) == {z for z, _ in values}
    for zone, dist in values:
        n = len(dist)
        row = got[zone]
        assert row["trips"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert v in dist
            at_most = sum(1 for x in dist if x <= v)
            below = sum(1 for x in dist if x < v)
            assert at_most >= (q - 0.01) * n
            assert below <= (q + 0.01) * n
