"""Reference SQL (DuckDB dialect) of the jobs that keep, choose and question stored cubes."""

from __future__ import annotations

from cubeflow.plans.reference_sql import _TIMED, CUBE_SPECS_IN_FORCE, STREAM_WITH, _instant

CUBE_NIGHTLY_REFRESH = f"""
WITH {_TIMED},
b AS (SELECT batch_id, CAST(CAST(min(planned_at) AS TIMESTAMP) AS DATE) AS arrival_date FROM archive_batches GROUP BY 1),
j AS (SELECT arrival_date, CAST(pickup AS DATE) AS day, pulocationid, ratecodeid FROM t JOIN b USING (batch_id) WHERE pickup IS NOT NULL AND arrival_date IS NOT NULL),
c AS (SELECT arrival_date, day, pulocationid, ratecodeid, count(*) AS n FROM j GROUP BY ALL),
f AS (SELECT *, arrival_date = min(arrival_date) OVER (PARTITION BY day, pulocationid, ratecodeid) AS fresh FROM c)
SELECT arrival_date, CAST(sum(n) AS BIGINT) AS trips, count(*) FILTER (fresh) AS cells_added,
       count(*) FILTER (NOT fresh) AS cells_changed, min(day) AS oldest_pickup_date
FROM f GROUP BY 1"""

STREAM_FULL_RUN = f"""{STREAM_WITH},
all_batches AS (SELECT DISTINCT batch_id FROM stream_progress UNION SELECT DISTINCT batch_id FROM record_batches),
in_force AS ({CUBE_SPECS_IN_FORCE.strip()}),
specs AS (
  SELECT f.spec_name, f.dims, f.time_grain, lower(trim(s.time_column)) AS time_column
  FROM in_force f JOIN cube_specs s ON lower(trim(s.spec_name)) = f.spec_name AND s.version = f.version AND s.enabled
  WHERE f.status = 'ok'
),
dropoffs AS (SELECT *, {_instant('tpep_dropoff_datetime')} AS dropoff_ts FROM trips),
cells AS (
  SELECT s.spec_name, t.batch_id,
    CASE s.time_grain WHEN 'minute' THEN date_trunc('minute', moment) WHEN 'hour' THEN date_trunc('hour', moment)
                      WHEN 'day' THEN CAST(date_trunc('day', moment) AS TIMESTAMP) ELSE moment END AS cell_time,
    list_transform(s.dims, lambda d: json_extract_string(t.doc, d)) AS dims
  FROM (SELECT *, to_json(d) AS doc FROM dropoffs d) t CROSS JOIN specs s,
    LATERAL (SELECT CASE s.time_column WHEN 'tpep_dropoff_datetime' THEN t.dropoff_ts ELSE t.pickup_ts END AS moment)
  WHERE moment IS NOT NULL
),
pieces AS (
  SELECT 'archive' AS sink, CAST(NULL AS VARCHAR) AS cube_name, batch_id, CAST(row_number() OVER () AS VARCHAR) AS piece FROM trips
  UNION ALL SELECT 'rejects', NULL, batch_id, CAST(row_number() OVER () AS VARCHAR) FROM classified WHERE reason IS NOT NULL
  UNION ALL SELECT DISTINCT 'keyed_trips', NULL, batch_id, concat_ws('|', total_amount, pickup_ts) FROM trips
  UNION ALL SELECT DISTINCT 'cube', spec_name, batch_id, concat_ws('|', cell_time, dims) FROM cells
),
firsts AS (SELECT *, min(batch_id) OVER (PARTITION BY sink, cube_name, piece) AS first FROM pieces),
grid AS (
  SELECT batch_id, sink, cube_name FROM all_batches,
    (SELECT unnest(['archive', 'rejects', 'keyed_trips']) AS sink, NULL AS cube_name UNION ALL SELECT 'cube', spec_name FROM specs)
)
SELECT g.batch_id, g.sink, g.cube_name, count(f.piece) AS written,
  CAST(sum(count(f.piece) FILTER (f.first = f.batch_id)) OVER (PARTITION BY g.sink, g.cube_name ORDER BY g.batch_id) AS BIGINT) AS stored
FROM grid g LEFT JOIN firsts f ON g.batch_id = f.batch_id AND g.sink = f.sink AND g.cube_name IS NOT DISTINCT FROM f.cube_name
GROUP BY 1, 2, 3"""


STREAM_WINDOW_COUNTS_LIVE = f"""{STREAM_WITH}
SELECT time_bucket(INTERVAL 10 MINUTES, pickup_ts) AS window_start, pulocationid, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS sum_total_amount, count(DISTINCT batch_id) AS batches, max(batch_id) AS last_batch_id
FROM trips GROUP BY 1, 2"""

_MEAN = "CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*)"
_NO_TIME, _NO_ZONE = "CAST(NULL AS TIMESTAMP)", "CAST(NULL AS INTEGER)"

CUBE_QUERY_ROUTED = f"""
WITH {_TIMED},
r AS (SELECT * FROM t WHERE pickup IS NOT NULL),
cells AS (
  SELECT 'archive_payment_cube' AS cube, (SELECT count(*) FROM (SELECT DISTINCT pickup, payment_type, ratecodeid FROM r)) AS n
  UNION ALL SELECT 'payment_cube_hourly', (SELECT count(*) FROM (SELECT DISTINCT date_trunc('hour', pickup), payment_type, ratecodeid FROM r))
  UNION ALL SELECT 'archive_location_cube', (SELECT count(*) FROM (SELECT DISTINCT pickup, pulocationid, ratecodeid FROM r))
  UNION ALL SELECT 'location_cube_daily', (SELECT count(*) FROM (SELECT DISTINCT CAST(pickup AS DATE), pulocationid, ratecodeid FROM r))
)
SELECT 1 AS question, (SELECT cube FROM cells ORDER BY n, cube LIMIT 1) AS cube, CAST(date_trunc('day', pickup) AS TIMESTAMP) AS cell_time,
       ratecodeid, {_NO_ZONE} AS pulocationid, {_MEAN} AS value FROM r GROUP BY 3, 4
UNION ALL SELECT 2, (SELECT cube FROM cells WHERE cube LIKE '%payment%' ORDER BY n, cube LIMIT 1), date_trunc('hour', pickup), NULL, NULL,
       CAST(sum(passenger_count) AS DOUBLE) FROM r WHERE payment_type = 1 GROUP BY 3
UNION ALL SELECT 3, (SELECT cube FROM cells WHERE cube LIKE '%location%' ORDER BY n, cube LIMIT 1), {_NO_TIME}, NULL, pulocationid,
       CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) FROM r WHERE ratecodeid = 1 GROUP BY 5
UNION ALL SELECT 4, 'archive_location_cube', date_trunc('hour', pickup), NULL, NULL, CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) FROM r GROUP BY 3
UNION ALL SELECT 5, 'archive_payment_cube', date_trunc('minute', pickup), NULL, NULL, CAST(sum(passenger_count) AS DOUBLE) FROM r GROUP BY 3
UNION ALL SELECT 6, NULL, NULL, NULL, NULL, NULL"""

CUBE_ICEBERG = f"""
WITH {_TIMED},
r AS (SELECT *, CAST(hour(pickup) AS INTEGER) AS hour_of_day FROM t WHERE pickup IS NOT NULL)
SELECT hour_of_day, vendorid, passenger_count, ratecodeid, pulocationid, dolocationid, payment_type, count(*) AS trips, {_MEAN} AS avg_total_amount
FROM r GROUP BY CUBE (hour_of_day, vendorid, passenger_count, ratecodeid, pulocationid, dolocationid, payment_type)
HAVING count(*) > 0 AND count(*) * 1000 >= (SELECT count(*) FROM r)"""

CUBE_AS_OF = f"""
WITH {_TIMED},
b AS (
  SELECT CAST(pickup AS DATE) AS pickup_date, payment_type, ratecodeid, batch_id, count(*) AS n,
         sum(CAST(total_amount AS DECIMAL(18,2))) AS total, sum(passenger_count) AS passengers
  FROM t WHERE pickup IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT pickup_date, payment_type, ratecodeid, batch_id AS valid_from_batch, lead(batch_id) OVER w AS valid_to_batch,
       CAST(sum(n) OVER w AS BIGINT) AS trips, CAST(sum(total) OVER w AS DOUBLE) / sum(n) OVER w AS avg_total_amount,
       CAST(sum(passengers) OVER w AS BIGINT) AS sum_passenger_count
FROM b WINDOW w AS (PARTITION BY pickup_date, payment_type, ratecodeid ORDER BY batch_id)"""


def cube_reference_sql() -> dict[str, str]:
    """Job name -> reference statement."""
    return {
        "cube_nightly_refresh": CUBE_NIGHTLY_REFRESH,
        "cube_query_routed": CUBE_QUERY_ROUTED,
        "cube_iceberg": CUBE_ICEBERG,
        "cube_as_of": CUBE_AS_OF,
        "stream_full_run": STREAM_FULL_RUN,
        "stream_window_counts_live": STREAM_WINDOW_COUNTS_LIVE,
    }
