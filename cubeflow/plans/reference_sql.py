"""Reference SQL (DuckDB dialect) stating what each job returns.

Each statement reads the captured tables as views named after them and
computes a job's result the plain way, with no regard to scale.  Tests run a
job on Spark and the matching statement on DuckDB over the same tables and
compare the rows.  Jobs whose results are approximate (sketches) or free in
form have no statement here; their tests check bounds or laws instead.
"""

from __future__ import annotations

TRIP_FIELDS = [
    ("vendorid", "int"),
    ("tpep_pickup_datetime", "string"),
    ("tpep_dropoff_datetime", "string"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("ratecodeid", "int"),
    ("store_and_fwd_flag", "string"),
    ("pulocationid", "int"),
    ("dolocationid", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
]
TRIP_COLS = ", ".join(n for n, _ in TRIP_FIELDS)


def _instant(expr: str) -> str:
    """UTC instant of a time string under the validation rule, else NULL."""
    t = f"trim({expr})"
    shape = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$'"
    frac = f"coalesce(TRY_CAST(rpad(substr({t}, 21, 6), 6, '0') AS BIGINT), 0)"
    return (
        f"(CASE WHEN regexp_matches({t}, {shape}) AND substr({t}, 18, 2) < '60' "
        f"THEN try_strptime(substr({t}, 1, 10) || ' ' || substr({t}, 12, 8), '%Y-%m-%d %H:%M:%S') "
        f"+ to_microseconds({frac}) END)"
    )


def _int_ok(f: str) -> str:
    return (
        f"coalesce(regexp_matches(trim({f}), '^[+-]?0*[0-9]{{1,10}}$') "
        f"AND TRY_CAST(trim({f}) AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)"
    )


def _double_ok(f: str) -> str:
    return (
        f"coalesce(regexp_matches(trim({f}), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"AND abs(TRY_CAST(trim({f}) AS DOUBLE)) < 1e16, false)"
    )


def _reason(fields: str) -> str:
    checks = []
    for i, (_, kind) in enumerate(TRIP_FIELDS, start=1):
        if kind == "int":
            checks.append(_int_ok(f"{fields}[{i}]"))
        elif kind == "double":
            checks.append(_double_ok(f"{fields}[{i}]"))
    return (
        f"CASE WHEN len({fields}) <> 17 THEN 'field_count' "
        f"WHEN NOT ({' AND '.join(checks)}) THEN 'bad_number' "
        f"WHEN {_instant(f'{fields}[2]')} IS NULL THEN 'bad_timestamp' END"
    )


def _typed(fields: str) -> str:
    out = []
    for i, (name, kind) in enumerate(TRIP_FIELDS, start=1):
        if kind == "string":
            out.append(f"{fields}[{i}] AS {name}")
        else:
            t = "INTEGER" if kind == "int" else "DOUBLE"
            out.append(f"CAST(trim({fields}[{i}]) AS {t}) AS {name}")
    return ", ".join(out)


# Fields of a feed line: split on every comma, trailing empty fields dropped.
_FEED_FIELDS = (
    "CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(line, ',+$', ''), ',') END"
)

# Distinct records, their lines, line kinds, and the batch each record is in.
FEED_LINES_CTE = r"""
records AS (
  SELECT DISTINCT topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS ts, value FROM feed_messages
),
bodies AS (
  SELECT topic, "partition", "offset", ts, regexp_replace(decode(value), '\n+$', '') AS body
  FROM records WHERE value IS NOT NULL
),
split_lines AS (
  SELECT topic, "partition", "offset", ts,
         unnest(range(len(string_split(body, chr(10))))) AS line_no,
         unnest(string_split(body, chr(10))) AS raw
  FROM bodies WHERE body <> ''
),
lines AS (
  SELECT topic, "partition", "offset", ts, CAST(line_no AS INTEGER) AS line_no,
         regexp_replace(raw, '\r$', '') AS line
  FROM split_lines
),
kinds AS (
  SELECT *, CASE WHEN line = '' THEN 'blank'
                 WHEN coalesce(string_split(line, ',')[5] = 'trip_distance', false) THEN 'header'
                 ELSE 'data' END AS kind
  FROM lines
)"""

BATCHES_CTE = r"""
ranges AS (
  SELECT DISTINCT topic, "partition", batch_id, start_offset, end_offset
  FROM stream_progress WHERE end_offset > start_offset
),
record_batches AS (
  SELECT r.topic, r."partition", r."offset",
         coalesce(min(p.batch_id), (SELECT max(batch_id) FROM stream_progress) + 1) AS batch_id
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM feed_messages) r
  LEFT JOIN ranges p ON p.topic = r.topic AND p."partition" = r."partition"
       AND r."offset" >= p.start_offset AND r."offset" < p.end_offset
  GROUP BY 1, 2, 3
)"""

CLASSIFIED_CTE = f"""
data_lines AS (
  SELECT k.*, b.batch_id, {_FEED_FIELDS} AS fields FROM kinds k
  JOIN record_batches b USING (topic, "partition", "offset")
  WHERE kind = 'data'
),
classified AS (
  SELECT *, {_reason('fields')} AS reason FROM data_lines
),
trips AS (
  SELECT topic, "partition", "offset", line_no, batch_id, ts, {_typed('fields')},
         {_instant('fields[2]')} AS pickup_ts
  FROM classified WHERE reason IS NULL
)"""

STREAM_WITH = "WITH " + ",".join([FEED_LINES_CTE, BATCHES_CTE, CLASSIFIED_CTE])

ARCHIVE_ROWS_CTE = f"""
WITH dedup AS (SELECT DISTINCT * FROM trip_archive),
valid AS (SELECT *, {_instant('tpep_pickup_datetime')} AS pickup_ts FROM dedup),
rows AS (SELECT * FROM valid WHERE pickup_ts IS NOT NULL)"""


def _mean(total: str, count: str) -> str:
    return f"CAST(sum(CAST({total} AS DECIMAL(18,2))) AS DOUBLE) / {count}"


ARCHIVE_DEDUPE = "SELECT DISTINCT * FROM trip_archive"

ARCHIVE_RESTART_DUPLICATES = f"""
WITH dedup AS (SELECT DISTINCT * FROM trip_archive)
SELECT min(arrival_seq) AS first_arrival_seq, count(DISTINCT arrival_seq) AS copies,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM dedup GROUP BY {TRIP_COLS} HAVING count(DISTINCT arrival_seq) >= 2"""

ARCHIVE_COMPACT_BY_PICKUP_DATE = f"""
WITH dedup AS (SELECT DISTINCT * FROM trip_archive)
SELECT arrival_seq, batch_id, {TRIP_COLS}, CAST({_instant('tpep_pickup_datetime')} AS DATE) AS pickup_date FROM dedup"""

ARCHIVE_PAYMENT_CUBE = f"""{ARCHIVE_ROWS_CTE}
SELECT pickup_ts AS tpep_pickup_datetime, payment_type, ratecodeid,
       {_mean('total_amount', 'count(*)')} AS avg_total_amount,
       CAST(sum(passenger_count) AS BIGINT) AS sum_passenger_count
FROM rows GROUP BY 1, 2, 3"""

ARCHIVE_LOCATION_CUBE = f"""{ARCHIVE_ROWS_CTE}
SELECT pickup_ts AS tpep_pickup_datetime, pulocationid, ratecodeid,
       CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS sum_trip_distance,
       {_mean('total_amount', 'count(*)')} AS avg_total_amount
FROM rows GROUP BY 1, 2, 3"""

PAYMENT_CUBE_HOURLY = f"""{ARCHIVE_ROWS_CTE}
SELECT date_trunc('hour', pickup_ts) AS pickup_hour, payment_type, ratecodeid,
       {_mean('total_amount', 'count(*)')} AS avg_total_amount,
       CAST(sum(passenger_count) AS BIGINT) AS sum_passenger_count, count(*) AS trips
FROM rows GROUP BY 1, 2, 3"""

LOCATION_CUBE_DAILY = f"""{ARCHIVE_ROWS_CTE}
SELECT CAST(pickup_ts AS DATE) AS pickup_date, pulocationid, ratecodeid,
       CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS sum_trip_distance,
       {_mean('total_amount', 'count(*)')} AS avg_total_amount, count(*) AS trips
FROM rows GROUP BY 1, 2, 3"""

BOTH_CUBES_ONE_SCAN = f"""
SELECT 'payment' AS cube, tpep_pickup_datetime, payment_type, NULL::INTEGER AS pulocationid, ratecodeid,
       avg_total_amount, sum_passenger_count, NULL::DOUBLE AS sum_trip_distance
FROM ({ARCHIVE_PAYMENT_CUBE}) p
UNION ALL
SELECT 'location', tpep_pickup_datetime, NULL::INTEGER, pulocationid, ratecodeid,
       avg_total_amount, NULL::BIGINT, sum_trip_distance
FROM ({ARCHIVE_LOCATION_CUBE}) l"""

PAYMENT_CUBE_ROLLUP = f"""{ARCHIVE_ROWS_CTE},
d AS (SELECT CAST(pickup_ts AS DATE) AS pickup_date, payment_type, ratecodeid, total_amount, passenger_count FROM rows)
SELECT 3 AS level, pickup_date, payment_type, ratecodeid, count(*) AS trips,
       {_mean('total_amount', 'count(*)')} AS avg_total_amount, CAST(sum(passenger_count) AS BIGINT) AS sum_passenger_count
FROM d GROUP BY 2, 3, 4
UNION ALL
SELECT 2, pickup_date, payment_type, NULL, count(*), {_mean('total_amount', 'count(*)')}, CAST(sum(passenger_count) AS BIGINT)
FROM d GROUP BY 2, 3
UNION ALL
SELECT 1, pickup_date, NULL, NULL, count(*), {_mean('total_amount', 'count(*)')}, CAST(sum(passenger_count) AS BIGINT)
FROM d GROUP BY 2
UNION ALL
SELECT 0, NULL, NULL, NULL, count(*), {_mean('total_amount', 'count(*)')}, CAST(sum(passenger_count) AS BIGINT)
FROM d"""

VENDOR_DAILY_REVENUE = f"""{ARCHIVE_ROWS_CTE}
SELECT CAST(pickup_ts AS DATE) AS pickup_date, vendorid, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS sum_total_amount,
       {_mean('trip_distance', 'count(*)')} AS avg_trip_distance
FROM rows GROUP BY 1, 2"""

PICKUP_TIME_NORMALIZE = f"""
SELECT tpep_pickup_datetime, {_instant('tpep_pickup_datetime')} AS pickup_ts, count(*) AS rows
FROM trip_archive GROUP BY 1"""

PICKUP_SPELLING_COLLISIONS = f"""
SELECT pickup_ts, count(*) AS spellings, sum("rows") AS rows
FROM ({PICKUP_TIME_NORMALIZE}) n WHERE pickup_ts IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

PAYMENT_CUBE_DAILY_QUERY = f"""{ARCHIVE_ROWS_CTE}
SELECT CAST(pickup_ts AS DATE) AS pickup_date, payment_type,
       {_mean('total_amount', 'count(*)')} AS avg_total_amount, CAST(sum(passenger_count) AS BIGINT) AS sum_passenger_count
FROM rows WHERE ratecodeid = 1 GROUP BY 1, 2"""

LOCATION_CUBE_DAILY_QUERY = f"""{ARCHIVE_ROWS_CTE}
SELECT CAST(pickup_ts AS DATE) AS pickup_date, pulocationid,
       CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS sum_trip_distance,
       {_mean('total_amount', 'count(*)')} AS avg_total_amount
FROM rows GROUP BY 1, 2"""

TOP_ZONES_BY_DISTANCE_DAILY = f"""
SELECT pickup_date, CAST(rank AS INTEGER) AS rank, pulocationid, sum_trip_distance FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_date ORDER BY sum_trip_distance DESC, pulocationid) AS rank
  FROM ({LOCATION_CUBE_DAILY_QUERY}) q
) WHERE rank <= 5"""

CUBE_CLUSTERED_SLICE = f"""{ARCHIVE_ROWS_CTE},
busiest AS (SELECT pickup_ts AS t FROM rows GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
cells AS (
  SELECT pickup_ts AS tpep_pickup_datetime, pulocationid, ratecodeid,
         CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS sum_trip_distance,
         {_mean('total_amount', 'count(*)')} AS avg_total_amount
  FROM rows WHERE pickup_ts = (SELECT t FROM busiest) GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY pulocationid DESC, ratecodeid) AS INTEGER) AS position, * FROM cells"""

CUBE_PREVIEW = f"""
SELECT CAST(row_number() OVER (ORDER BY tpep_pickup_datetime, payment_type DESC, ratecodeid) AS INTEGER) AS position, *
FROM ({ARCHIVE_PAYMENT_CUBE}) c
ORDER BY tpep_pickup_datetime, payment_type DESC, ratecodeid LIMIT 20"""

HOURLY_DEMAND_BY_ZONE = f"""{ARCHIVE_ROWS_CTE}
SELECT pulocationid, CAST(hour(pickup_ts) AS INTEGER) AS hour_of_day, count(*) AS trips,
       count(DISTINCT CAST(pickup_ts AS DATE)) AS days,
       {_mean('total_amount', 'count(*)')} AS avg_total_amount
FROM rows GROUP BY 1, 2"""

ZONE_HOURLY_CUBE = f"""{ARCHIVE_ROWS_CTE}
SELECT date_trunc('hour', pickup_ts) AS pickup_hour, pulocationid, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS sum_total_amount,
       CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS sum_trip_distance
FROM rows GROUP BY 1, 2"""

# --- events stand-in trips ---------------------------------------------------

EVENTS_TRIPS_CTE = """
WITH e AS (
  SELECT *, CAST(round(value * 100) AS BIGINT) AS fare FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL
),
t AS (
  SELECT date_trunc('hour', ts) AS pickup,
         strftime(date_trunc('hour', ts), '%Y-%m-%d %H:%M:%S') AS pickup_text,
         CASE event_type WHEN 'purchase' THEN 1 WHEN 'click' THEN 1 WHEN 'view' THEN 2 WHEN 'signup' THEN 3 ELSE 4 END AS payment_type,
         CASE WHEN user_id % 10 = 8 THEN 2 WHEN user_id % 10 = 9 THEN 5 ELSE 1 END AS ratecodeid,
         1 + (event_id + user_id) % 6 AS passenger_count,
         fare + 50 * (event_id % 3) + 75 * (user_id % 5) + 80 + CASE WHEN event_id % 20 = 0 THEN 554 ELSE 0 END AS total_cents,
         fare % 2000 AS distance_cents,
         1 + user_id % 7 AS pulocationid,
         1 + event_id % 2 AS vendorid,
         event_id % 3 AS batch_id,
         event_id AS seq
  FROM e
)"""

EVENTS_TRIP_PAYMENT_CUBE = f"""{EVENTS_TRIPS_CTE}
SELECT pickup AS tpep_pickup_datetime, payment_type, ratecodeid,
       CAST(sum(total_cents) AS DOUBLE) / 100 / count(*) AS avg_total_amount,
       CAST(sum(passenger_count) AS BIGINT) AS sum_passenger_count
FROM t GROUP BY 1, 2, 3"""

EVENTS_TRIP_LOCATION_CUBE = f"""{EVENTS_TRIPS_CTE}
SELECT pickup AS tpep_pickup_datetime, pulocationid, ratecodeid,
       CAST(sum(distance_cents) AS DOUBLE) / 100 AS sum_trip_distance,
       CAST(sum(total_cents) AS DOUBLE) / 100 / count(*) AS avg_total_amount
FROM t GROUP BY 1, 2, 3"""

EVENTS_TRIP_PAYMENT_UPSERT = f"""{EVENTS_TRIPS_CTE},
last AS (SELECT *, max(batch_id) OVER (PARTITION BY pickup, payment_type, ratecodeid) AS last_batch FROM t)
SELECT pickup AS tpep_pickup_datetime, payment_type, ratecodeid,
       CAST(sum(total_cents) AS DOUBLE) / 100 / count(*) AS avg_total_amount,
       CAST(sum(passenger_count) AS BIGINT) AS sum_passenger_count
FROM last WHERE batch_id = last_batch GROUP BY 1, 2, 3"""

EVENTS_TRIP_KEYED_UPSERT = f"""{EVENTS_TRIPS_CTE}
SELECT total_amount, tpep_pickup_datetime, vendorid, trip_distance, seq FROM (
  SELECT CAST(total_cents AS DOUBLE) / 100 AS total_amount, pickup_text AS tpep_pickup_datetime,
         vendorid, CAST(distance_cents AS DOUBLE) / 100 AS trip_distance, seq,
         row_number() OVER (PARTITION BY total_cents, pickup_text
                            ORDER BY batch_id DESC, seq DESC, distance_cents DESC) AS rn
  FROM t
) WHERE rn = 1"""

# --- the topic feed ------------------------------------------------------------

FEED_LINES = f"""WITH {FEED_LINES_CTE}
SELECT topic, "partition", "offset", line_no, line, kind FROM kinds"""

LINE_VALIDATION = f"""WITH {FEED_LINES_CTE},
f AS (SELECT *, {_FEED_FIELDS} AS fields FROM kinds WHERE kind = 'data')
SELECT topic, "partition", "offset", line_no, CAST(len(fields) AS INTEGER) AS field_count, {_reason('fields')} AS reason FROM f"""

HEADER_VARIANTS = f"""WITH {FEED_LINES_CTE}
SELECT line, count(*) AS occurrences, any_value(kind) = 'header' AS dropped FROM kinds
WHERE kind IN ('data', 'header') AND lower(trim(string_split(line, ',')[1])) = 'vendorid'
GROUP BY line"""

_NON_BLANK = (
    "coalesce(len(list_filter(list_transform(string_split(regexp_replace(decode(value), '\\n+$', ''), chr(10)), "
    "lambda x: regexp_replace(x, '\\r$', '')), lambda x: x <> '')), 0)"
)

REDELIVERED_RECORDS = f"""
SELECT topic, "partition", "offset", count(*) AS copies, CAST(max({_NON_BLANK}) AS INTEGER) AS lines
FROM feed_messages GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

FEED_PARTITION_DAILY_VOLUME = f"""
WITH per_record AS (
  SELECT topic, "partition", "offset", CAST(CAST("timestamp" AS TIMESTAMP) AS DATE) AS day, count(*) AS copies,
         max({_NON_BLANK}) AS lines, max(coalesce(octet_length(value), 0)) AS bytes
  FROM feed_messages GROUP BY 1, 2, 3, 4
)
SELECT topic, "partition", day, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS records,
       CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(bytes) AS BIGINT) AS payload_bytes
FROM per_record GROUP BY 1, 2, 3"""

PROGRESS_LOG_CHECK = r"""
WITH log AS (SELECT DISTINCT topic, "partition", batch_id, start_offset, end_offset FROM stream_progress),
per_batch AS (
  SELECT topic, "partition", batch_id, count(*) AS n, max(end_offset) AS e FROM log GROUP BY 1, 2, 3
),
prev AS (
  SELECT *, lag(e) OVER (PARTITION BY topic, "partition" ORDER BY batch_id) AS prev_end FROM per_batch
),
tops AS (SELECT topic, "partition", max("offset") AS m FROM feed_messages GROUP BY 1, 2)
SELECT DISTINCT * FROM (
  SELECT topic, "partition", batch_id, 'conflicting_ranges' AS issue FROM per_batch WHERE n > 1
  UNION ALL SELECT topic, "partition", batch_id, 'reversed' FROM log WHERE end_offset < start_offset
  UNION ALL SELECT l.topic, l."partition", l.batch_id, 'gap' FROM log l JOIN prev p USING (topic, "partition", batch_id)
            WHERE (p.prev_end IS NULL AND l.start_offset > 0) OR l.start_offset > p.prev_end
  UNION ALL SELECT l.topic, l."partition", l.batch_id, 'overlap' FROM log l JOIN prev p USING (topic, "partition", batch_id)
            WHERE l.start_offset < p.prev_end
  UNION ALL SELECT l.topic, l."partition", l.batch_id, 'beyond_data' FROM log l LEFT JOIN tops t USING (topic, "partition")
            WHERE l.end_offset > coalesce(t.m, -1) + 1
)"""

STREAM_RESUME_PLAN = r"""
WITH last AS (SELECT max(batch_id) AS l FROM stream_progress WHERE committed_at IS NOT NULL),
parts AS (SELECT DISTINCT topic, "partition" FROM feed_messages),
resume AS (
  SELECT topic, "partition", max(end_offset) AS r FROM stream_progress
  WHERE batch_id IN (SELECT batch_id FROM stream_progress WHERE committed_at IS NOT NULL) GROUP BY 1, 2
),
plan AS (SELECT p.topic, p."partition", coalesce(r.r, 0) AS resume_offset FROM parts p LEFT JOIN resume r USING (topic, "partition"))
SELECT topic, "partition", CAST(resume_offset AS BIGINT) AS resume_offset,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM stream_progress WHERE batch_id = coalesce((SELECT l FROM last) + 1, 0))
            THEN coalesce((SELECT l FROM last) + 1, 0) END AS BIGINT) AS redo_batch_id,
       (SELECT count(DISTINCT "offset") FROM feed_messages m
        WHERE m.topic = plan.topic AND m."partition" = plan."partition" AND m."offset" >= plan.resume_offset) AS pending_records
FROM plan"""

BATCH_FRESHNESS = f"""WITH {BATCHES_CTE.strip()},
recs AS (SELECT DISTINCT topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS ts FROM feed_messages),
per_batch AS (
  SELECT b.batch_id, count(*) AS records, min(ts) AS first_record_ts, max(ts) AS last_record_ts
  FROM recs JOIN record_batches b USING (topic, "partition", "offset") GROUP BY 1
),
commits AS (SELECT batch_id, max(CAST(committed_at AS TIMESTAMP)) AS committed_at FROM stream_progress GROUP BY 1)
SELECT p.*, c.committed_at,
       CAST(floor(epoch_us(c.committed_at - p.last_record_ts) / 1e6) AS BIGINT) AS lag_seconds
FROM per_batch p LEFT JOIN commits c USING (batch_id)"""

STREAM_TRIPS_TO_ARCHIVE = f"""{STREAM_WITH}
SELECT {TRIP_COLS}, batch_id, topic, "partition", "offset", line_no FROM trips"""

STREAM_REJECTS = f"""{STREAM_WITH}
SELECT topic, "partition", "offset", line_no, batch_id, line, reason FROM classified WHERE reason IS NOT NULL"""


def _stream_cube(dim: str, measures: str, replace: bool) -> str:
    src = "trips"
    if replace:
        src = (
            f"(SELECT * FROM (SELECT *, max(batch_id) OVER (PARTITION BY pickup_ts, {dim}, ratecodeid) AS lb FROM trips) "
            f"WHERE batch_id = lb)"
        )
    return f"""{STREAM_WITH}
SELECT pickup_ts AS tpep_pickup_datetime, {dim}, ratecodeid, {measures} FROM {src} s GROUP BY 1, 2, 3"""


_PAYMENT_MEASURES = f"{_mean('total_amount', 'count(*)')} AS avg_total_amount, CAST(sum(passenger_count) AS BIGINT) AS sum_passenger_count"
_LOCATION_MEASURES = (
    "CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS sum_trip_distance, "
    f"{_mean('total_amount', 'count(*)')} AS avg_total_amount"
)

STREAM_PAYMENT_CUBE_REPLACE = _stream_cube("payment_type", _PAYMENT_MEASURES, True)
STREAM_LOCATION_CUBE_REPLACE = _stream_cube("pulocationid", _LOCATION_MEASURES, True)
STREAM_PAYMENT_CUBE_ACCUMULATE = _stream_cube("payment_type", _PAYMENT_MEASURES, False)
STREAM_LOCATION_CUBE_ACCUMULATE = _stream_cube("pulocationid", _LOCATION_MEASURES, False)

STREAM_BATCH_REPORT = f"""{STREAM_WITH},
all_batches AS (SELECT DISTINCT batch_id FROM stream_progress UNION SELECT DISTINCT batch_id FROM record_batches)
SELECT a.batch_id,
  (SELECT count(*) FROM trips t WHERE t.batch_id = a.batch_id) AS rows,
  (SELECT count(*) FROM classified c WHERE c.batch_id = a.batch_id AND c.reason IS NOT NULL) AS rejects,
  (SELECT count(DISTINCT (pickup_ts, payment_type, ratecodeid)) FROM trips t WHERE t.batch_id = a.batch_id) AS payment_cells,
  (SELECT count(DISTINCT (pickup_ts, pulocationid, ratecodeid)) FROM trips t WHERE t.batch_id = a.batch_id) AS location_cells
FROM all_batches a"""

RAW_KEYED_UPSERT = f"""{STREAM_WITH}
SELECT total_amount, pickup_ts AS tpep_pickup_datetime, vendorid, tpep_dropoff_datetime, passenger_count, trip_distance,
       ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, batch_id, topic, "partition", "offset", line_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY total_amount, pickup_ts
        ORDER BY batch_id DESC, ts DESC, topic DESC, "partition" DESC, "offset" DESC, line_no DESC) AS rn
  FROM trips
) WHERE rn = 1"""

CELLS_SPANNING_BATCHES = f"""{STREAM_WITH},
spanning AS (
  SELECT pickup_ts, payment_type, ratecodeid, count(DISTINCT batch_id) AS batches,
         min(batch_id) AS first_batch, max(batch_id) AS last_batch,
         {_mean('total_amount', 'count(*)')} AS acc_avg, CAST(sum(passenger_count) AS BIGINT) AS acc_pass
  FROM trips GROUP BY 1, 2, 3 HAVING count(DISTINCT batch_id) >= 2
),
lastb AS (
  SELECT t.pickup_ts, t.payment_type, t.ratecodeid,
         {_mean('t.total_amount', 'count(*)')} AS rep_avg, CAST(sum(t.passenger_count) AS BIGINT) AS rep_pass
  FROM trips t JOIN spanning s ON t.pickup_ts = s.pickup_ts AND t.payment_type = s.payment_type
       AND t.ratecodeid = s.ratecodeid AND t.batch_id = s.last_batch
  GROUP BY 1, 2, 3
)
SELECT s.pickup_ts AS tpep_pickup_datetime, s.payment_type, s.ratecodeid, CAST(s.batches AS INTEGER) AS batches,
       s.first_batch, s.last_batch, l.rep_avg AS replace_avg_total_amount, l.rep_pass AS replace_sum_passenger_count,
       s.acc_avg AS accumulate_avg_total_amount, s.acc_pass AS accumulate_sum_passenger_count
FROM spanning s JOIN lastb l USING (pickup_ts, payment_type, ratecodeid)"""

FEED_LATE_TRIPS = f"""{STREAM_WITH}
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE epoch_us(ts - pickup_ts) > 3600000000) AS late_trips,
       CAST(floor(max(epoch_us(ts - pickup_ts)) / 1e6) AS BIGINT) AS max_lateness_seconds
FROM trips GROUP BY 1"""

REJECT_REASON_DAILY = f"""{STREAM_WITH}
SELECT CAST(ts AS DATE) AS day, reason, count(*) AS rejects, count(DISTINCT (topic, "partition", "offset")) AS records
FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2"""

PICKUP_WINDOW_COUNTS = f"""{STREAM_WITH}
SELECT time_bucket(INTERVAL 10 MINUTE, pickup_ts) AS window_start, pulocationid, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS sum_total_amount
FROM trips GROUP BY 1, 2"""

WATERMARKED_PAYMENT_CUBE = f"""{STREAM_WITH},
per_batch AS (SELECT batch_id, max(pickup_ts) AS m FROM trips GROUP BY 1),
marks AS (
  SELECT b.batch_id, (SELECT max(m) FROM per_batch p WHERE p.batch_id < b.batch_id) - INTERVAL 1 HOUR AS w FROM per_batch b
),
kept AS (SELECT t.* FROM trips t JOIN marks k USING (batch_id) WHERE k.w IS NULL OR t.pickup_ts >= k.w)
SELECT pickup_ts AS tpep_pickup_datetime, payment_type, ratecodeid,
       {_mean('total_amount', 'count(*)')} AS avg_total_amount,
       CAST(sum(passenger_count) AS BIGINT) AS sum_passenger_count, count(*) AS trips
FROM kept GROUP BY 1, 2, 3"""

# --- landing files --------------------------------------------------------------

_CSV_FIELDS = (
    "list_transform(regexp_extract_all(line, '(\"(?:[^\"]|\"\")*\"|[^,]*)(?:,|$)', 1), "
    "lambda x: CASE WHEN regexp_matches(x, '^\"(?:[^\"]|\"\")*\"$') THEN replace(x[2:-2], '\"\"', '\"') ELSE x END)"
)

LANDING_CTE = f"""
WITH files AS (
  SELECT path, CAST(dense_rank() OVER (ORDER BY modified, path) - 1 AS INTEGER) AS file_batch
  FROM (SELECT DISTINCT path, modified FROM landing_files)
),
l AS (
  SELECT f.path, f.file_batch, lf.line_no, regexp_replace(lf.line, '\\r$', '') AS line, lf.line AS raw_line
  FROM landing_files lf JOIN files f USING (path)
),
raw_fields AS (SELECT *, {_CSV_FIELDS} AS rf FROM l),
fl AS (
  SELECT *, rf[1:coalesce(len(rf) - list_position(list_reverse(list_transform(rf, lambda x: x <> '')), true) + 1, 0)] AS fields
  FROM raw_fields
),
k AS (
  SELECT *, CASE WHEN line = '' THEN 'blank' WHEN coalesce(fields[5] = 'trip_distance', false) THEN 'header' ELSE 'data' END AS kind
  FROM fl
),
c AS (SELECT *, CASE WHEN kind = 'data' THEN {_reason('fields')} END AS reason FROM k)"""

LANDING_FILES_TO_TRIPS = f"""{LANDING_CTE}
SELECT path, line_no, file_batch, {_typed('fields')} FROM c WHERE kind = 'data' AND reason IS NULL"""

LANDING_REJECTS = f"""{LANDING_CTE}
SELECT path, line_no, file_batch, line, reason FROM c WHERE kind = 'data' AND reason IS NOT NULL"""

LANDING_FILE_SUMMARY = f"""{LANDING_CTE}
SELECT path, (SELECT max(modified) FROM landing_files x WHERE x.path = c.path) AS modified, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'blank') AS blanks, count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'data' AND reason IS NULL) AS valid,
       count(*) FILTER (WHERE kind = 'data' AND reason IS NOT NULL) AS rejected,
       bool_or(raw_line LIKE '%' || chr(13)) AS crlf
FROM c GROUP BY path"""

LANDING_PAYMENT_CUBE_REPLACE = f"""{LANDING_CTE},
t AS (SELECT file_batch, {_typed('fields')}, {_instant('fields[2]')} AS pickup_ts FROM c WHERE kind = 'data' AND reason IS NULL),
lb AS (SELECT *, max(file_batch) OVER (PARTITION BY pickup_ts, payment_type, ratecodeid) AS last_batch FROM t)
SELECT pickup_ts AS tpep_pickup_datetime, payment_type, ratecodeid,
       {_mean('total_amount', 'count(*)')} AS avg_total_amount, CAST(sum(passenger_count) AS BIGINT) AS sum_passenger_count
FROM lb WHERE file_batch = last_batch GROUP BY 1, 2, 3"""

LANDING_BATCH_REPORT = f"""{LANDING_CTE},
t AS (SELECT file_batch, path, {_typed('fields')}, {_instant('fields[2]')} AS pickup_ts FROM c WHERE kind = 'data' AND reason IS NULL)
SELECT f.file_batch, f.path,
       (SELECT count(*) FROM t WHERE t.path = f.path) AS rows,
       (SELECT count(*) FROM c WHERE c.path = f.path AND kind = 'data' AND reason IS NOT NULL) AS rejects,
       (SELECT count(DISTINCT (pickup_ts, payment_type, ratecodeid)) FROM t WHERE t.path = f.path) AS payment_cells
FROM (SELECT DISTINCT file_batch, path FROM c) f"""

# --- configuration ---------------------------------------------------------------

_TRIP_LIST = "[" + ", ".join(f"'{n}'" for n, _ in TRIP_FIELDS) + "]"

CUBE_SPECS_IN_FORCE = f"""
WITH s AS (SELECT *, lower(trim(spec_name)) AS name FROM cube_specs),
names AS (SELECT DISTINCT name FROM s),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC, updated_at DESC) AS rn FROM s WHERE enabled
  ) WHERE rn = 1
),
r AS (SELECT n.name, b.* EXCLUDE (name) FROM names n LEFT JOIN best b USING (name))
SELECT name AS spec_name, version,
  CASE WHEN version IS NULL THEN 'disabled'
       WHEN NOT list_contains({_TRIP_LIST}, lower(trim(time_column)))
         OR len(list_filter(dims, lambda d: NOT list_contains({_TRIP_LIST}, lower(trim(d))))) > 0
         OR len(list_filter(measures, lambda m: m."column" IS NOT NULL AND NOT list_contains({_TRIP_LIST}, lower(trim(m."column"))))) > 0
         THEN 'unknown_column'
       WHEN len(list_filter(measures, lambda m: m.fn NOT IN ('sum', 'avg', 'count')
              OR (m.fn = 'count' AND m."column" IS NOT NULL)
              OR (m.fn IN ('sum', 'avg') AND m."column" IS NULL))) > 0 THEN 'bad_measure'
       WHEN time_grain IS NOT NULL AND time_grain NOT IN ('minute', 'hour', 'day') THEN 'bad_grain'
       ELSE 'ok' END AS status,
  CASE WHEN version IS NOT NULL THEN list_transform(dims, lambda d: lower(trim(d))) END AS dims,
  time_grain, merge
FROM r"""

LINEITEM_SPEC_CUBE = """
SELECT CAST(date_trunc('month', l_shipdate) AS DATE) AS ship_month, l_returnflag, l_linestatus,
       sum(l_quantity) AS sum_quantity, avg(l_extendedprice) AS avg_extendedprice, count(*) AS lines
FROM lineitem GROUP BY 1, 2, 3"""


_TIMED = f"""t AS (
  SELECT *, {_instant('tpep_pickup_datetime')} AS pickup, {_instant('tpep_dropoff_datetime')} AS dropoff
  FROM (SELECT DISTINCT * FROM trip_archive)
)"""

ARCHIVE_LATE_ARRIVALS = f"""
WITH {_TIMED},
b AS (SELECT batch_id, CAST(min(planned_at) AS TIMESTAMP) AS arrival FROM archive_batches GROUP BY 1),
j AS (SELECT *, arrival - pickup > INTERVAL 24 HOURS AS late FROM t JOIN b USING (batch_id) WHERE pickup IS NOT NULL AND arrival IS NOT NULL)
SELECT CAST(arrival AS DATE) AS arrival_date, count(*) AS trips, count(*) FILTER (late) AS late_trips,
       CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (late), 0) AS DOUBLE) AS late_total_amount,
       min(pickup) FILTER (late) AS oldest_late_pickup
FROM j GROUP BY 1"""

ARCHIVE_TRIP_AUDIT = f"""
WITH {_TIMED},
i AS (
  SELECT arrival_seq, batch_id, vendorid, list_filter([
    CASE WHEN dropoff IS NULL THEN 'bad_dropoff_time' END,
    CASE WHEN pickup IS NULL THEN 'bad_pickup_time' END,
    CASE WHEN dropoff < pickup THEN 'dropoff_before_pickup' END,
    CASE WHEN trip_distance <= 0 THEN 'no_distance' END,
    CASE WHEN passenger_count <= 0 THEN 'no_passengers' END,
    CASE WHEN round(total_amount * 100) <> round(fare_amount * 100) + round(extra * 100) + round(mta_tax * 100)
      + round(tip_amount * 100) + round(tolls_amount * 100) + round(improvement_surcharge * 100) THEN 'total_mismatch' END
  ], lambda x: x IS NOT NULL) AS issues FROM t
)
SELECT * FROM i WHERE len(issues) > 0"""

ZONE_FLOW_HOURLY = f"""
WITH {_TIMED},
s AS (
  SELECT date_trunc('hour', pickup) AS hour_start, pulocationid AS zone_id, 1 AS d, 0 AS a FROM t WHERE pickup IS NOT NULL
  UNION ALL SELECT date_trunc('hour', dropoff), dolocationid, 0, 1 FROM t WHERE dropoff IS NOT NULL
),
h AS (SELECT hour_start, zone_id, sum(d) AS departures, sum(a) AS arrivals FROM s GROUP BY 1, 2)
SELECT *, (SELECT sum(o.arrivals - o.departures) FROM h o WHERE o.zone_id IS NOT DISTINCT FROM h.zone_id
           AND CAST(o.hour_start AS DATE) = CAST(h.hour_start AS DATE) AND o.hour_start <= h.hour_start) AS day_balance
FROM h"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference statement."""
    return {
        "archive_dedupe": ARCHIVE_DEDUPE,
        "archive_late_arrivals": ARCHIVE_LATE_ARRIVALS,
        "archive_trip_audit": ARCHIVE_TRIP_AUDIT,
        "zone_flow_hourly": ZONE_FLOW_HOURLY,
        "archive_restart_duplicates": ARCHIVE_RESTART_DUPLICATES,
        "archive_compact_by_pickup_date": ARCHIVE_COMPACT_BY_PICKUP_DATE,
        "archive_payment_cube": ARCHIVE_PAYMENT_CUBE,
        "archive_location_cube": ARCHIVE_LOCATION_CUBE,
        "payment_cube_hourly": PAYMENT_CUBE_HOURLY,
        "location_cube_daily": LOCATION_CUBE_DAILY,
        "both_cubes_one_scan": BOTH_CUBES_ONE_SCAN,
        "payment_cube_rollup": PAYMENT_CUBE_ROLLUP,
        "vendor_daily_revenue": VENDOR_DAILY_REVENUE,
        "pickup_time_normalize": PICKUP_TIME_NORMALIZE,
        "pickup_spelling_collisions": PICKUP_SPELLING_COLLISIONS,
        "payment_cube_daily_query": PAYMENT_CUBE_DAILY_QUERY,
        "location_cube_daily_query": LOCATION_CUBE_DAILY_QUERY,
        "top_zones_by_distance_daily": TOP_ZONES_BY_DISTANCE_DAILY,
        "cube_clustered_slice": CUBE_CLUSTERED_SLICE,
        "cube_preview": CUBE_PREVIEW,
        "hourly_demand_by_zone": HOURLY_DEMAND_BY_ZONE,
        "zone_hourly_cube": ZONE_HOURLY_CUBE,
        "events_trip_payment_cube": EVENTS_TRIP_PAYMENT_CUBE,
        "events_trip_location_cube": EVENTS_TRIP_LOCATION_CUBE,
        "events_trip_payment_upsert": EVENTS_TRIP_PAYMENT_UPSERT,
        "events_trip_keyed_upsert": EVENTS_TRIP_KEYED_UPSERT,
        "feed_lines": FEED_LINES,
        "line_validation": LINE_VALIDATION,
        "header_variants": HEADER_VARIANTS,
        "redelivered_records": REDELIVERED_RECORDS,
        "feed_partition_daily_volume": FEED_PARTITION_DAILY_VOLUME,
        "progress_log_check": PROGRESS_LOG_CHECK,
        "stream_resume_plan": STREAM_RESUME_PLAN,
        "batch_freshness": BATCH_FRESHNESS,
        "stream_trips_to_archive": STREAM_TRIPS_TO_ARCHIVE,
        "stream_rejects": STREAM_REJECTS,
        "stream_payment_cube_replace": STREAM_PAYMENT_CUBE_REPLACE,
        "stream_location_cube_replace": STREAM_LOCATION_CUBE_REPLACE,
        "stream_payment_cube_accumulate": STREAM_PAYMENT_CUBE_ACCUMULATE,
        "stream_location_cube_accumulate": STREAM_LOCATION_CUBE_ACCUMULATE,
        "stream_batch_report": STREAM_BATCH_REPORT,
        "raw_keyed_upsert": RAW_KEYED_UPSERT,
        "cells_spanning_batches": CELLS_SPANNING_BATCHES,
        "feed_late_trips": FEED_LATE_TRIPS,
        "reject_reason_daily": REJECT_REASON_DAILY,
        "pickup_window_counts": PICKUP_WINDOW_COUNTS,
        "watermarked_payment_cube": WATERMARKED_PAYMENT_CUBE,
        "payment_cube_compacted": STREAM_PAYMENT_CUBE_REPLACE,
        "location_cube_compacted": STREAM_LOCATION_CUBE_ACCUMULATE,
        "cube_specs_in_force": CUBE_SPECS_IN_FORCE,
        "lineitem_spec_cube": LINEITEM_SPEC_CUBE,
    }
