"""Jobs over the typed trip archive: deduplication, compaction, cube backfills
and the queries answered from stored cubes.

The archive is append-only and written per micro-batch.  A retried append
repeats whole rows (same ``arrival_seq``); a restart that re-reads the feed
archives a trip again under a new ``arrival_seq``, and such trips are real
arrivals that count again.  Rows sharing an ``arrival_seq`` are identical, so
deduplication is a ``distinct`` over only the columns a job needs, done after
row-local filters and before any aggregation.
"""

from __future__ import annotations

import dataclasses
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeflow.functions.money import CENTS, cents, mean
from cubeflow.functions.timeparse import parse_instant, utc_date, utc_hour
from cubeflow.operators import cubes
from cubeflow.operators.cubes import CELL_TIME, ROWS, CubeSpec, Measure
from cubeflow.operators.ranking import number_rows, top_n_per_group
from cubeflow.operators.records import computed_once
from cubeflow.presets import LOCATION_CUBE, PAYMENT_CUBE, PICKUP_TS, ZONE_HOURLY_CUBE
from cubeflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from cubeflow.sinks import cube_store
from cubeflow.sinks.growing_cube import GrowingCube
from cubeflow.sinks.storage import run_folder, shared_root
from cubeflow.sinks.tables import current_version, path_exists, publish_version
from cubeflow.sources.tables import read_table, table_path

ARCHIVE = "trip_archive"


def read_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ARCHIVE)


def dedupe(archive: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``arrival_seq`` (over ``columns``, which must include it)."""
    return archive.select(*(columns or archive.columns)).distinct()


#: So many trips of one task keep its tables of rows and cells to a few hundred MB.
TRIPS_PER_TASK = 250_000


def tasks_for(archive: DataFrame) -> int:
    """How many tasks trips are dealt to; counting stored ones reads only the ends of their files."""
    return max(archive.count() // TRIPS_PER_TASK, archive.sparkSession.sparkContext.defaultParallelism)


def valid_pickup_rows(archive: DataFrame, columns: list[str], tasks: int = 0) -> DataFrame:
    """Deduplicated rows whose pickup string names a valid instant, with that
    instant as ``pickup_ts`` and only ``columns`` besides.

    With ``tasks``, the trips of an instant meet in one of so many tasks, and
    cells of exact times need no further shuffle."""
    cols = [c for c in dict.fromkeys(columns) if c not in ("arrival_seq", PICKUP_TS)]
    rows = computed_once(
        archive.select("arrival_seq", "tpep_pickup_datetime", *[c for c in cols if c != "tpep_pickup_datetime"]),
        **{PICKUP_TS: parse_instant("tpep_pickup_datetime")},
    ).select("arrival_seq", PICKUP_TS, *cols)
    rows = rows.where(F.col(PICKUP_TS).isNotNull())
    return (rows.repartition(tasks, PICKUP_TS) if tasks else rows).distinct()


def spec_columns(spec: CubeSpec) -> list[str]:
    return list(spec.dims) + [m.column for m in spec.measures if m.column]


def archive_partials(archive: DataFrame, spec: CubeSpec, tasks: int = 0) -> DataFrame:
    """Cube partials over the whole archive (cumulative: every batch counts).

    ``tasks`` is for cubes of exact times, see :func:`valid_pickup_rows`."""
    return cubes.partials(valid_pickup_rows(archive, spec_columns(spec), 0 if spec.time_grain else tasks), spec)


def store_archive_cube(spark: SparkSession, archive: DataFrame, spec: CubeSpec, job: str) -> str:
    path = run_folder(spark, job)
    cube_store.write_cube(archive_partials(archive, spec, tasks_for(archive)), path, spec)
    return path


def read_archive_cube(spark: SparkSession, spec: CubeSpec, path: str) -> DataFrame:
    """The partials of a stored cube of the archive, also when it has no rows."""
    schema = T.StructType([*partials_schema(spark, spec), T.StructField(cube_store.DATE_PARTITION, T.DateType())])
    return cube_store.read_cube(spark, path, schema)


def files_under(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path``, as Spark lists them; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "modificationTime", "length")


def unseen_trips(spark: SparkSession, archive: str, new_files: list[str]) -> DataFrame:
    """The trips of files that were added to the archive.

    A retried append repeats rows of its batch, so older files are read for the batches
    that the new ones hold again, and for those alone."""
    new = spark.read.parquet(*new_files)
    first, last = new.agg(F.min("batch_id"), F.max("batch_id")).first()
    rows = spark.read.parquet(archive)
    older = rows.where(F.col("batch_id").between(first, last) & ~F.col("_metadata.file_path").isin(new_files))
    return new.join(older.select("arrival_seq"), "arrival_seq", "left_anti")


def partials_schema(spark: SparkSession, spec: CubeSpec) -> T.StructType:
    """The columns of a stored cube of the archive."""
    return archive_partials(spark.createDataFrame([], TRIP_SCHEMA).withColumn("arrival_seq", F.lit(None).cast("long")), spec).schema


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def current_cube(spark: SparkSession, source_dir: str, spec: CubeSpec) -> GrowingCube:
    """The archive's stored cube, which all questions to it share.

    Files added since the last call are folded in; nothing else is read. If a file was
    changed or is gone, the cube starts anew. While the whole archive is away, the last version answers.
    """
    archive = table_path(source_dir, ARCHIVE)
    root = f"{shared_root(spark)}/cubeflow/growing_cubes/{digest(archive)}/{spec.name}-{digest(repr(spec))}"
    schema = partials_schema(spark, spec)
    cube = GrowingCube.current(spark, root, spec, schema)
    if cube.marker and not path_exists(spark, archive):
        return cube
    files, tasks = files_under(spark, archive), 0
    if cube.marker:
        known = spark.read.parquet(cube.marker)
        if known.join(files, known.columns, "left_anti").isEmpty():
            added = [row.path for row in files.join(known, files.columns, "left_anti").collect()]
            if not added:
                return cube
            trips = unseen_trips(spark, archive, added)
        else:
            cube, trips = GrowingCube(root, spec, schema), read_archive(spark, source_dir)
            tasks = tasks_for(trips)
    else:
        trips = read_archive(spark, source_dir)
        tasks = tasks_for(trips)
    listed = f"{root}/files-{uuid.uuid4().hex}"
    files.write.parquet(listed)
    return cube.refreshed(archive_partials(trips, spec, tasks), listed)


def built_once(spark: SparkSession, source_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A table that ``build`` makes from the archive, stored and reused until a file of the archive changes."""
    archive = table_path(source_dir, ARCHIVE)
    marks = files_under(spark, archive).agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length")), F.count("*")).first()
    root = f"{shared_root(spark)}/cubeflow/built_once/{digest(f'{archive} {marks}')}/{name}"
    version = current_version(spark, root) or publish_version(spark, lambda path: build().write.parquet(path), root)
    return spark.read.parquet(version)


def stored_cube(spark: SparkSession, source_dir: str, spec: CubeSpec) -> DataFrame:
    """The partials of the archive's stored cube."""
    return current_cube(spark, source_dir, spec).read(spark)


# --- deduplication and compaction -------------------------------------------


def archive_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """The archive without the rows a retried batch append wrote twice."""
    return dedupe(read_archive(spark, source_dir))


def archive_restart_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips archived under several arrivals after a restart re-read the feed.

    First one row per arrival (retried copies collapse map-side), then one
    row per identical trip with counts that also combine map-side, so even a
    trip repeated a huge number of times never reaches one task whole.
    """
    arrivals = dedupe(read_archive(spark, source_dir), ["arrival_seq", "batch_id", *TRIP_COLUMNS])
    return (
        arrivals.groupBy(*TRIP_COLUMNS)
        .agg(
            F.min("arrival_seq").alias("first_arrival_seq"),
            F.count(F.lit(1)).alias("copies"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .where(F.col("copies") >= 2)
        .select("first_arrival_seq", "copies", "first_batch_id", "last_batch_id")
    )


def compact_archive(spark: SparkSession, archive: DataFrame, table_root: str) -> str:
    """Rewrite the archive as one table partitioned by UTC pickup date, without
    retried duplicates; invalid pickups go to the null-date partition.

    Copies are removed first by a hash aggregate that combines them map-side
    (a row copied many times never reaches one task whole).  The rows are then
    range-partitioned on (pickup_date, arrival_seq), so a busy date is split
    over many tasks and every task writes a contiguous slice: few files per
    date.  The new version is published only once complete (see
    ``publish_version``).
    """
    rows = archive.withColumn("pickup_date", utc_date(parse_instant("tpep_pickup_datetime")))

    def writer(path: str) -> None:
        (
            rows.distinct()
            .repartitionByRange("pickup_date", "arrival_seq")
            .write.partitionBy("pickup_date")
            .parquet(path)
        )

    return publish_version(spark, writer, table_root)


def archive_compact_by_pickup_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact the archive into a date-partitioned table and read it back."""
    version = compact_archive(spark, read_archive(spark, source_dir), run_folder(spark, "archive_compact"))
    out = spark.read.parquet(version)
    return out.select(
        "arrival_seq", "batch_id", *TRIP_COLUMNS, F.col("pickup_date").cast("date").alias("pickup_date")
    )


# --- cubes over the whole archive -------------------------------------------


def archive_payment_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment cube rebuilt from the whole archive, stored as partials."""
    path = store_archive_cube(spark, read_archive(spark, source_dir), PAYMENT_CUBE, "archive_payment_cube")
    return cubes.finalize(read_archive_cube(spark, PAYMENT_CUBE, path), PAYMENT_CUBE)


def archive_location_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location cube rebuilt from the whole archive, stored as partials."""
    path = store_archive_cube(spark, read_archive(spark, source_dir), LOCATION_CUBE, "archive_location_cube")
    return cubes.finalize(read_archive_cube(spark, LOCATION_CUBE, path), LOCATION_CUBE)


PAYMENT_HOURLY = dataclasses.replace(
    PAYMENT_CUBE,
    name="payment_hourly",
    time_grain="hour",
    time_alias="pickup_hour",
    measures=(*PAYMENT_CUBE.measures, Measure("count", None, "trips")),
)


def payment_cube_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment cube at hour grain."""
    return cubes.finalize(archive_partials(read_archive(spark, source_dir), PAYMENT_HOURLY), PAYMENT_HOURLY)


LOCATION_DAILY = dataclasses.replace(
    LOCATION_CUBE, name="location_daily", time_grain="day", measures=(*LOCATION_CUBE.measures, Measure("count", None, "trips"))
)


def location_cube_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location cube at day grain."""
    return daily_location_cells(archive_partials(read_archive(spark, source_dir), LOCATION_DAILY))


def daily_location_cells(partials: DataFrame) -> DataFrame:
    """The cells of the daily location cube as questions see them."""
    return cubes.finalize(partials, LOCATION_DAILY).select(
        utc_date(LOCATION_DAILY.output_time).alias("pickup_date"),
        "pulocationid",
        "ratecodeid",
        "sum_trip_distance",
        "avg_total_amount",
        "trips",
    )


def both_cubes_one_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment and location cells from one read of the archive: each trip counts
    for a cell of either cube, and one shuffle by pickup time serves both."""
    archive = read_archive(spark, source_dir)
    rows = valid_pickup_rows(
        archive,
        ["payment_type", "pulocationid", "ratecodeid", "total_amount", "passenger_count", "trip_distance"],
        tasks_for(archive),
    )

    def cell(cube: str, **own: str) -> Column:
        kinds = {"payment_type": "int", "pulocationid": "int", "passenger_count": "long", "trip_distance": CENTS}
        values = {"trip_distance": cents("trip_distance")}
        return F.struct(
            F.lit(cube).alias("cube"),
            *[(values.get(c, F.col(c)) if c in own.values() else F.lit(None)).cast(kind).alias(f"_{c}") for c, kind in kinds.items()],
        )

    both = F.array(cell("payment", dim="payment_type", measure="passenger_count"), cell("location", dim="pulocationid", measure="trip_distance"))
    cells = rows.select(PICKUP_TS, "ratecodeid", "total_amount", F.inline(both))
    agg = cells.groupBy("cube", PICKUP_TS, "_payment_type", "_pulocationid", "ratecodeid").agg(
        F.sum(cents("total_amount")).alias("_total"),
        F.count("total_amount").alias("_n"),
        F.sum("_passenger_count").alias("_passengers"),
        F.sum("_trip_distance").alias("_distance"),
    )
    return agg.select(
        "cube",
        F.col(PICKUP_TS).alias("tpep_pickup_datetime"),
        F.col("_payment_type").alias("payment_type"),
        F.col("_pulocationid").alias("pulocationid"),
        "ratecodeid",
        mean(F.col("_total"), F.col("_n")).alias("avg_total_amount"),
        F.col("_passengers").alias("sum_passenger_count"),
        F.col("_distance").cast("double").alias("sum_trip_distance"),
    )


def payment_cube_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily payment figures with subtotals (rollup over day, payment, rate).

    The finest level is aggregated first; the rollup's row expansion then
    works on that small table instead of on every trip.
    """
    rows = valid_pickup_rows(read_archive(spark, source_dir), ["payment_type", "ratecodeid", "total_amount", "passenger_count"])
    base = rows.groupBy(utc_date(PICKUP_TS).alias("pickup_date"), "payment_type", "ratecodeid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents("total_amount")).alias("_total"),
        F.sum(F.col("passenger_count").cast("long")).alias("_passengers"),
    )
    rolled = base.rollup("pickup_date", "payment_type", "ratecodeid").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_n").alias("trips"),
        F.sum("_total").alias("_total"),
        F.sum("_passengers").alias("sum_passenger_count"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"),
        "pickup_date",
        "payment_type",
        "ratecodeid",
        F.col("trips").cast("long").alias("trips"),
        mean(F.col("_total"), F.col("trips")).alias("avg_total_amount"),
        F.col("sum_passenger_count").cast("long").alias("sum_passenger_count"),
    )


# --- sketches and plain aggregates ------------------------------------------

QUANTILE_ACCURACY = 10_000  # rank error 1/10000 of a group


def trip_distance_quantiles_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of distance per pickup zone.

    ``percentile_approx`` keeps a mergeable sketch per zone, so a zone holding
    a large share of all trips is summarised inside each task before the
    shuffle; only the row count is exact.
    """
    rows = dedupe(read_archive(spark, source_dir), ["arrival_seq", "pulocationid", "trip_distance"])
    q = F.percentile_approx("trip_distance", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("pulocationid").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "pulocationid", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


ROUTES_RSD = 0.01  # relative standard deviation of the HyperLogLog++ estimate


def distinct_routes_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct (pickup zone, dropoff zone) pairs per pickup date.

    Repeated rows cannot change a distinct count, so no dedupe shuffle is
    needed; HyperLogLog++ sketches merge map-side.
    """
    archive = read_archive(spark, source_dir)
    rows = archive.select(parse_instant("tpep_pickup_datetime").alias(PICKUP_TS), "pulocationid", "dolocationid").where(
        F.col(PICKUP_TS).isNotNull()
    )
    return rows.groupBy(utc_date(PICKUP_TS).alias("pickup_date")).agg(
        F.approx_count_distinct(F.struct("pulocationid", "dolocationid"), ROUTES_RSD).cast("long").alias("routes")
    )


def vendor_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, exact revenue (refunds included) and mean distance per vendor and day."""
    rows = valid_pickup_rows(read_archive(spark, source_dir), ["vendorid", "total_amount", "trip_distance"])
    agg = rows.groupBy(utc_date(PICKUP_TS).alias("pickup_date"), "vendorid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(cents("total_amount")).alias("_total"),
        F.sum(cents("trip_distance")).alias("_distance"),
    )
    return agg.select(
        "pickup_date",
        "vendorid",
        "trips",
        F.col("_total").cast("double").alias("sum_total_amount"),
        mean(F.col("_distance"), F.col("trips")).alias("avg_trip_distance"),
    )


def pickup_time_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pickup spelling with the UTC instant it denotes (null if invalid).

    Strings are counted first and parsed once per distinct string.
    """
    counts = read_archive(spark, source_dir).groupBy("tpep_pickup_datetime").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("tpep_pickup_datetime", parse_instant("tpep_pickup_datetime").alias("pickup_ts"), "rows")


def pickup_spelling_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instants written in more than one spelling, which a text-keyed cube splits."""
    norm = pickup_time_normalize(spark, source_dir).where(F.col("pickup_ts").isNotNull())
    return (
        norm.groupBy("pickup_ts")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


# --- queries answered from stored cubes -------------------------------------


def _daily(parts: DataFrame, spec: CubeSpec, dims: list[str], where=None) -> DataFrame:
    """Stored partials re-aggregated to UTC days and ``dims``."""
    daily = cubes.rollup(parts, spec, "day", dims, where)
    return daily.withColumn("pickup_date", utc_date(CELL_TIME)).drop(CELL_TIME)


def payment_cube_daily_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily mean total and passengers per payment type for standard-rate
    trips, answered from the stored payment cube (exact: sums over counts)."""
    daily = _daily(stored_cube(spark, source_dir, PAYMENT_CUBE), PAYMENT_CUBE, ["payment_type"], F.col("ratecodeid") == 1)
    return daily.select(
        "pickup_date",
        "payment_type",
        mean(F.col("avg_total_amount__sum"), F.col("avg_total_amount__n")).alias("avg_total_amount"),
        F.col("sum_passenger_count__sum").cast("long").alias("sum_passenger_count"),
    )


def _daily_location(spark: SparkSession, source_dir: str) -> DataFrame:
    daily = _daily(stored_cube(spark, source_dir, LOCATION_CUBE), LOCATION_CUBE, ["pulocationid"])
    return daily.select(
        "pickup_date",
        "pulocationid",
        F.col("sum_trip_distance__sum").cast("double").alias("sum_trip_distance"),
        mean(F.col("avg_total_amount__sum"), F.col("avg_total_amount__n")).alias("avg_total_amount"),
    )


def location_cube_daily_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily distance and mean total per pickup zone from the stored location cube."""
    return _daily_location(spark, source_dir)


def top_zones_by_distance_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each pickup day, the five zones with the most distance driven."""
    daily = _daily_location(spark, source_dir)
    top = top_n_per_group(daily, ["pickup_date"], [F.col("sum_trip_distance").desc(), F.col("pulocationid").asc()], 5)
    return top.select("pickup_date", F.col("rank").cast("int").alias("rank"), "pulocationid", "sum_trip_distance")


def cube_clustered_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location cells of the busiest pickup time, in stored clustering order.

    The busiest time is found from the stored row counts; the slice itself is
    read from the folder of its day with a pushed-down time filter.
    """
    cube = current_cube(spark, source_dir, LOCATION_CUBE)
    stored = cube.read(spark)
    busiest = (
        stored.groupBy(CELL_TIME)
        .agg(F.sum(ROWS).alias("_rows"))
        .orderBy(F.col("_rows").desc(), F.col(CELL_TIME).asc())
        .select(F.unix_micros(CELL_TIME).alias("us"), utc_date(CELL_TIME).alias("day"))
        .first()
    )
    if busiest is None:
        sliced = stored.where(F.lit(False))
    else:
        sliced = cube.read(spark, [str(busiest["day"])]).where(F.col(CELL_TIME) == F.timestamp_micros(F.lit(busiest["us"])))
    cells = cubes.finalize(sliced, LOCATION_CUBE)
    numbered = number_rows(cells, [F.col("pulocationid").desc(), F.col("ratecodeid").asc()])
    return numbered.select("position", "tpep_pickup_datetime", "pulocationid", "ratecodeid", "sum_trip_distance", "avg_total_amount")


PREVIEW_ROWS = 20


def cube_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twenty payment cells in key order, as printed after a write."""
    cells = cubes.finalize(stored_cube(spark, source_dir, PAYMENT_CUBE), PAYMENT_CUBE)
    order = [F.col("tpep_pickup_datetime").asc(), F.col("payment_type").desc(), F.col("ratecodeid").asc()]
    first = cells.orderBy(*order).limit(PREVIEW_ROWS)
    return number_rows(first, order).select(
        "position", "tpep_pickup_datetime", "payment_type", "ratecodeid", "avg_total_amount", "sum_passenger_count"
    )


def hourly_demand_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand per pickup zone and hour of day, from the stored hourly zone cube."""
    stored = stored_cube(spark, source_dir, ZONE_HOURLY_CUBE)
    agg = stored.groupBy("pulocationid", utc_hour(CELL_TIME).alias("hour_of_day")).agg(
        F.sum(ROWS).alias("trips"),
        F.count_distinct(utc_date(CELL_TIME)).alias("days"),
        F.sum("sum_total_amount__sum").alias("_total"),
    )
    return agg.select(
        "pulocationid",
        "hour_of_day",
        F.col("trips").cast("long").alias("trips"),
        F.col("days").cast("long").alias("days"),
        mean(F.col("_total"), F.col("trips")).alias("avg_total_amount"),
    )


def zone_hourly_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly trips, revenue and distance per pickup zone, stored as partials;
    the small cube that hourly demand questions are answered from."""
    return cubes.finalize(stored_cube(spark, source_dir, ZONE_HOURLY_CUBE), ZONE_HOURLY_CUBE)
