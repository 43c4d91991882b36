"""Configuration-driven cubes equal the same cubes written by hand."""

import pytest

from cubeflow.plans import config
from cubeflow.plans.reference_sql import _instant
from tests.compare import assert_same_rows, duck_rows


def _spec_sql(spec) -> str:
    """Brute force for one spec: deduplicated rows, valid time, per-cell measures."""
    t = _instant(spec.time_column)
    grain = {None: "ts", "minute": "date_trunc('minute', ts)", "hour": "date_trunc('hour', ts)", "day": "date_trunc('day', ts)"}[
        spec.time_grain
    ]
    dims = ", ".join(f"CAST({d} AS VARCHAR)" for d in spec.dims)
    measures = []
    for m in spec.measures:
        if m.fn == "count":
            measures.append("CAST(count(*) AS DOUBLE)")
        elif m.fn == "sum":
            measures.append(f"CAST(sum(CAST({m.column} AS DECIMAL(18,2))) AS DOUBLE)")
        else:
            measures.append(f"CAST(sum(CAST({m.column} AS DECIMAL(18,2))) AS DOUBLE) / count({m.column})")
    src = "r"
    if spec.merge == "replace":
        src = f"(SELECT * FROM (SELECT *, max(batch_id) OVER (PARTITION BY cell, {', '.join(spec.dims)}) AS lb FROM r) WHERE batch_id = lb)"
    return f"""
WITH d AS (SELECT DISTINCT * FROM trip_archive),
r0 AS (SELECT *, {t} AS ts FROM d),
r AS (SELECT *, {grain} AS cell FROM r0 WHERE ts IS NOT NULL)
SELECT '{spec.name}' AS spec_name, cell AS cell_time, [{dims}] AS dim_values, [{', '.join(measures)}] AS measure_values
FROM {src} GROUP BY cell, {', '.join(spec.dims)}"""


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_spec_cubes_equal_hand_written(spark, scale, request):
    sf001 = request.getfixturevalue(scale)
    specs = config.specs_in_force(spark, sf001)
    assert {s.name for s in specs} == {"payment", "location", "payment_hourly", "dropoff_daily", "zone_minute"}
    got = config.spec_cubes_from_config(spark, sf001)
    sql = " UNION ALL ".join(f"SELECT * FROM ({_spec_sql(s)})" for s in specs)
    assert_same_rows(got, duck_rows(sql, sf001))


def test_bad_specs_are_reported_not_fatal(spark, sf001):
    status = {r["spec_name"]: r["status"] for r in config.cube_specs_in_force(spark, sf001).collect()}
    assert status["tolls_daily"] == "unknown_column"
    assert status["flag_audit"] == "disabled"
    assert status["zone_minute"] == "ok"
