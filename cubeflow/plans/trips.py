"""Jobs that look at single trips of the archive: their faults, fares, travel times and flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeflow.functions.money import cents
from cubeflow.functions.timeparse import MICROS, floor_to, parse_instant, utc_date, utc_hour
from cubeflow.operators.records import computed_once
from cubeflow.plans.archive import QUANTILE_ACCURACY, built_once, read_archive, valid_pickup_rows
from cubeflow.presets import PICKUP_TS
from cubeflow.schema import TRIP_COLUMNS
from cubeflow.sources.tables import read_table

FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"]


def _timed(archive: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each row with its instants ``pickup`` and ``dropoff``, null if not valid."""
    rows = archive.select("arrival_seq", "tpep_pickup_datetime", "tpep_dropoff_datetime", *columns)
    times = {"pickup": parse_instant("tpep_pickup_datetime"), "dropoff": parse_instant("tpep_dropoff_datetime")}
    return computed_once(rows, **times).drop("tpep_pickup_datetime", "tpep_dropoff_datetime")


def _travelled(archive: DataFrame, *columns: str) -> DataFrame:
    """Trips that end after they start, once each, with their travel time in ``seconds``."""
    seconds = (F.unix_micros("dropoff") - F.unix_micros("pickup")) / F.lit(1e6)
    rows = _timed(archive, *columns).where("dropoff > pickup")
    return rows.select("arrival_seq", *columns, seconds.alias("seconds")).distinct()


def archive_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival day, how many trips came more than a day after their pickup, and their
    money: what a report of past days gains after the fact.

    A batch arrives when it is first planned; trips of batches without a plan are left out."""
    trips = valid_pickup_rows(read_archive(spark, source_dir), ["batch_id", "total_amount"])
    batches = read_table(spark, source_dir, "archive_batches").groupBy("batch_id").agg(F.min("planned_at").alias("arrival"))
    trips = trips.join(batches.where("arrival is not null"), "batch_id")
    late = F.unix_micros("arrival") - F.unix_micros(PICKUP_TS) > MICROS["day"]
    return trips.groupBy(utc_date("arrival").alias("arrival_date")).agg(
        F.count("*").alias("trips"),
        F.count_if(late).alias("late_trips"),
        F.coalesce(F.sum(F.when(late, cents("total_amount"))).cast("double"), F.lit(0.0)).alias("late_total_amount"),
        F.min(F.when(late, F.col(PICKUP_TS))).alias("oldest_late_pickup"),
    )


def archive_trip_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that would distort metrics, each with all that is wrong with it."""
    rows = _timed(read_archive(spark, source_dir), "batch_id", "vendorid", "trip_distance", "passenger_count", "total_amount", *FARE_PARTS)
    parts = sum((cents(c) for c in FARE_PARTS[1:]), cents(FARE_PARTS[0]))
    issues = {
        "bad_dropoff_time": F.col("dropoff").isNull(),
        "bad_pickup_time": F.col("pickup").isNull(),
        "dropoff_before_pickup": F.col("dropoff") < F.col("pickup"),
        "no_distance": F.col("trip_distance") <= 0,
        "no_passengers": F.col("passenger_count") <= 0,
        "total_mismatch": cents("total_amount") != parts,
    }
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in issues.items()]))
    rows = computed_once(rows, issues=found).where(F.size("issues") > 0)
    return rows.select("arrival_seq", "batch_id", "vendorid", "issues").distinct()


def route_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of the travel time from each zone to each other.

    Each task sums up a busy route in a sketch before the shuffle; only ranks are approximate."""
    trips = _travelled(read_archive(spark, source_dir), "pulocationid", "dolocationid")
    times = F.percentile_approx("seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return trips.groupBy("pulocationid", "dolocationid").agg(F.count("*").alias("trips"), times.alias("times")).select(
        "pulocationid", "dolocationid", "trips", F.col("times")[0].alias("p50_seconds"), F.col("times")[1].alias("p90_seconds")
    )


def zone_flow_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cabs that leave and reach each zone by the hour, and their balance since midnight UTC."""
    trips = _timed(read_archive(spark, source_dir), "pulocationid", "dolocationid").distinct()

    def side(time: str, zone: str, leaves: int) -> Column:
        counts = [F.lit(leaves).alias("leaves"), F.lit(1 - leaves).alias("reaches")]
        return F.struct(floor_to(time, "hour").alias("hour_start"), F.col(zone).alias("zone_id"), *counts)

    sides = trips.select(F.inline(F.array(side("pickup", "pulocationid", 1), side("dropoff", "dolocationid", 0))))
    hours = sides.where("hour_start is not null").groupBy("hour_start", "zone_id").agg(
        F.sum("leaves").alias("departures"), F.sum("reaches").alias("arrivals")
    )
    # At most 24 rows for each zone and day.
    so_far = Window.partitionBy("zone_id", utc_date("hour_start")).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("day_balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


def usual_fares(trips: DataFrame) -> DataFrame:
    """Per rate code, the least-squares plane of ``fare_amount`` over ``trip_distance`` and ``minutes``.

    Built from means and covariances, which tasks combine before the shuffle. If distance
    and time rise together in all trips, one of them carries the plane; if neither
    varies, the mean does."""
    x, t, y = "trip_distance", "minutes", "fare_amount"
    moments = trips.groupBy(F.col("ratecodeid").alias("code")).agg(
        *[F.avg(c).alias(f"mean_{c}") for c in (x, t, y)],
        *[F.covar_pop(a, b).alias(n) for n, a, b in (("xx", x, x), ("tt", t, t), ("xt", x, t), ("xy", x, y), ("ty", t, y))],
    )
    varies = lambda v, c: F.col(v) > 1e-18 * (1 + F.col(f"mean_{c}") * F.col(f"mean_{c}"))
    both = F.col("xx") * F.col("tt")
    rest = both - F.col("xt") * F.col("xt")
    plane = varies("xx", x) & varies("tt", t) & (rest > 1e-12 * both)
    by_x = F.when(plane, (F.col("xy") * F.col("tt") - F.col("ty") * F.col("xt")) / rest).when(varies("xx", x), F.col("xy") / F.col("xx"))
    by_t = F.when(plane, (F.col("ty") * F.col("xx") - F.col("xy") * F.col("xt")) / rest).when(~varies("xx", x) & varies("tt", t), F.col("ty") / F.col("tt"))
    return moments.select("code", *[f"mean_{c}" for c in (x, t, y)], F.coalesce(by_x, F.lit(0.0)).alias("by_x"), F.coalesce(by_t, F.lit(0.0)).alias("by_t"))


def trip_fare_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip's fare beside the usual one for its distance, duration and rate code."""
    trips = _travelled(read_archive(spark, source_dir), "ratecodeid", "trip_distance", "fare_amount")
    trips = trips.where("fare_amount > 0").withColumn("minutes", F.col("seconds") / 60)
    # A tariff has few rate codes: their planes go to the trips, or all trips of the usual code would meet in one task.
    scored = trips.join(F.broadcast(usual_fares(trips)), F.col("ratecodeid").eqNullSafe(F.col("code")))
    expected = (
        F.col("mean_fare_amount")
        + F.col("by_x") * (F.col("trip_distance") - F.col("mean_trip_distance"))
        + F.col("by_t") * (F.col("minutes") - F.col("mean_minutes"))
    )
    return scored.select("arrival_seq", "ratecodeid", "fare_amount", expected.alias("expected_fare"))


def trips_once(archive: DataFrame) -> DataFrame:
    """Trips with a valid ``pickup``; one that was archived again after a restart counts once."""
    trips = archive.select(*TRIP_COLUMNS).distinct()
    return computed_once(trips, pickup=parse_instant("tpep_pickup_datetime")).where("pickup is not null")


#: How far apart two parties may set off and still share a cab, in microseconds.
SHARED_WITHIN = 300 * 1_000_000


def shared_rides(trips: DataFrame) -> DataFrame:
    """Per route, its trips and the most pairs that can share a cab, each trip in one pair at most.

    Where each trip follows the one before closely enough, neighbours can pair up: half of
    such a chain. Trips in one slot of time always belong to one chain, so tasks count them
    by slot first, and only slots, not trips, are put in order for each route."""
    route = ["pulocationid", "dolocationid"]
    time = F.unix_micros("pickup")
    slots = trips.groupBy(*route, (time - F.pmod(time, F.lit(SHARED_WITHIN))).alias("slot")).agg(
        F.count("*").alias("n"), F.min(time).alias("first"), F.max(time).alias("last")
    )
    in_order = Window.partitionBy(*route).orderBy("slot")
    apart = F.coalesce(F.col("first") - F.lag("last").over(in_order) > SHARED_WITHIN, F.lit(True))
    chains = slots.withColumn("starts", apart.cast("long")).withColumn("chain", F.sum("starts").over(in_order))
    chains = chains.groupBy(*route, "chain").agg(F.sum("n").alias("n"))
    return chains.groupBy(*route).agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).cast("long").alias("shared_rides"))


def shared_ride_potential(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per route, how many rides small parties could have shared because they set off within five minutes."""
    return shared_rides(trips_once(read_archive(spark, source_dir).where(F.col("passenger_count").isin(1, 2))))


def unusual_hours(hours: DataFrame) -> DataFrame:
    """Hours whose ``trips`` are far from the zone's median for that hour of day, from counts by
    ``hour_start`` and ``pulocationid``. Hours without a count had no trips.

    A zone has one row for each hour of day, with an entry for each day: no row is made for
    the many hours in which nothing happened, unless that is unusual."""
    day = utc_date("hour_start")
    days = hours.agg(F.collect_set(day)).scalar()
    busy = F.array_sort(F.collect_list(F.struct("trips", day.alias("day"))))
    usual = hours.groupBy("pulocationid", utc_hour("hour_start").alias("hour")).agg(busy.alias("busy")).withColumn("days", days)
    idle = F.size("days") - F.size("busy")
    # The idle days come first in order of trips.
    at = lambda place: F.when(place < idle, 0).otherwise(F.get("busy", (place - idle).cast("int"))["trips"])
    middle = (at(F.floor((F.size("days") - 1) / 2)) + at(F.floor(F.size("days") / 2))) / 2
    usual = computed_once(usual, usual_trips=middle)
    far = lambda trips: F.pow(trips - F.col("usual_trips"), 2) > 9 * F.when(F.col("usual_trips") < 1, 1.0).otherwise(F.col("usual_trips"))
    without = F.transform(F.array_except("days", F.col("busy.day")), lambda d: F.struct(F.lit(0).cast("long").alias("trips"), d.alias("day")))
    entries = F.concat(F.filter("busy", lambda e: far(e["trips"])), F.when(far(F.lit(0)), without).otherwise(F.array().cast("array<struct<trips:bigint,day:date>>")))
    start = F.timestamp_micros(F.unix_date("day") * F.lit(MICROS["day"]) + F.col("hour") * F.lit(MICROS["hour"]))
    return usual.select("pulocationid", "hour", "usual_trips", F.inline(entries)).select(start.alias("hour_start"), "pulocationid", "trips", "usual_trips")


def zone_demand_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours in which a zone had far more or far fewer pickups than usual at that time of day."""
    count = lambda: trips_once(read_archive(spark, source_dir)).groupBy(floor_to("pickup", "hour").alias("hour_start"), "pulocationid").agg(F.count("*").alias("trips"))
    return unusual_hours(built_once(spark, source_dir, "hourly_pickups", count))
