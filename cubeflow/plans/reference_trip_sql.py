"""Reference SQL (DuckDB dialect) of the jobs on shared rides, unusual demand, withdrawals and replayed files."""

from __future__ import annotations

from cubeflow.plans.reference_sql import ARCHIVE_ROWS_CTE, LANDING_CTE, TRIP_COLS, _instant, _mean

_ONCE = f"""
WITH once AS (SELECT DISTINCT {TRIP_COLS} FROM trip_archive),
timed AS (SELECT *, {_instant('tpep_pickup_datetime')} AS pickup FROM once),
t AS (SELECT * FROM timed WHERE pickup IS NOT NULL)"""

SHARED_RIDE_POTENTIAL = f"""{_ONCE},
steps AS (
  SELECT pulocationid, dolocationid, pickup,
         coalesce(pickup - lag(pickup) OVER (PARTITION BY pulocationid, dolocationid ORDER BY pickup) > INTERVAL 300 SECONDS, true) AS starts
  FROM t WHERE passenger_count IN (1, 2)
),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY pulocationid, dolocationid ORDER BY pickup ROWS UNBOUNDED PRECEDING) AS chain FROM steps
),
chains AS (SELECT pulocationid, dolocationid, chain, count(*) AS n FROM numbered GROUP BY ALL)
SELECT pulocationid, dolocationid, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_rides FROM chains GROUP BY 1, 2"""

ZONE_DEMAND_ALERTS = f"""{_ONCE},
counts AS (SELECT date_trunc('hour', pickup) AS hour_start, pulocationid, count(*) AS trips FROM t GROUP BY 1, 2),
grid AS (
  SELECT CAST(d.day AS TIMESTAMP) + to_hours(h.hour) AS hour_start, z.pulocationid, h.hour
  FROM (SELECT DISTINCT CAST(pickup AS DATE) AS day FROM t) d, (SELECT DISTINCT pulocationid FROM t) z, (SELECT unnest(range(24)) AS hour) h
),
filled AS (
  SELECT g.*, coalesce(c.trips, 0) AS trips
  FROM grid g LEFT JOIN counts c ON c.hour_start = g.hour_start AND c.pulocationid IS NOT DISTINCT FROM g.pulocationid
),
usual AS (SELECT *, median(trips) OVER (PARTITION BY pulocationid, hour) AS usual_trips FROM filled)
SELECT hour_start, pulocationid, trips, CAST(usual_trips AS DOUBLE) AS usual_trips
FROM usual WHERE (trips - usual_trips) ** 2 > 9 * greatest(usual_trips, 1)"""

VENDOR_WITHDRAWAL = f"""{ARCHIVE_ROWS_CTE},
r AS (SELECT *, vendorid IS NOT DISTINCT FROM 4 AS theirs FROM rows)
SELECT CAST(pickup_ts AS DATE) AS pickup_date, pulocationid, ratecodeid,
       count(*) FILTER (theirs) AS trips_removed, count(*) FILTER (NOT theirs) AS trips_left,
       CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) FILTER (NOT theirs) AS DOUBLE) AS sum_trip_distance,
       {_mean('CASE WHEN NOT theirs THEN total_amount END', 'nullif(count(total_amount) FILTER (NOT theirs), 0)')} AS avg_total_amount
FROM r GROUP BY 1, 2, 3 HAVING count(*) FILTER (theirs) > 0"""

LANDING_FILES_TO_FEED = f"""{LANDING_CTE},
whole AS (SELECT *, rf[1:len(rf) - CASE WHEN ends_with(line, ',') THEN 0 ELSE 1 END] AS all_fields FROM c WHERE line <> '')
SELECT path, line_no, file_batch, array_to_string(all_fields, ',') AS value
FROM whole WHERE len(list_filter(all_fields, lambda x: contains(x, ','))) = 0"""


def trip_reference_sql() -> dict[str, str]:
    """Job name -> reference statement."""
    return {
        "shared_ride_potential": SHARED_RIDE_POTENTIAL,
        "zone_demand_alerts": ZONE_DEMAND_ALERTS,
        "vendor_withdrawal": VENDOR_WITHDRAWAL,
        "landing_files_to_feed": LANDING_FILES_TO_FEED,
    }
