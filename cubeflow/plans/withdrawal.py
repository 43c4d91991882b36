"""Takes one vendor's trips out of the archive and out of the stored cube that was built from it.

The cube loses exactly what those trips added to it, so only they are read and only the
days they touch are written again. The archive gets a new version without them.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeflow.functions.timeparse import utc_date
from cubeflow.operators import cubes
from cubeflow.operators.cubes import CELL_TIME, ROWS, Measure
from cubeflow.plans.archive import ARCHIVE, LOCATION_DAILY, archive_partials, current_cube, digest, partials_schema
from cubeflow.sinks.growing_cube import GrowingCube
from cubeflow.sinks.storage import run_folder
from cubeflow.sinks.tables import current_version, publish_version
from cubeflow.sources.tables import table_path

#: The daily location cube with the number of known distances: without any, their sum is null, not 0.
REDUCIBLE_DAILY = dataclasses.replace(
    LOCATION_DAILY, name="location_daily_reducible", measures=(*LOCATION_DAILY.measures, Measure("avg", "trip_distance", "avg_trip_distance"))
)


@dataclass(frozen=True)
class ArchiveWithCube:
    """An archive and its daily location cube, kept in step under ``root``.

    Both start as they are in ``source_dir``, whose own files never change."""

    root: str
    source_dir: str

    def archive_version(self, spark: SparkSession) -> str:
        return current_version(spark, f"{self.root}/archive") or table_path(self.source_dir, ARCHIVE)

    def cube(self, spark: SparkSession) -> GrowingCube:
        own = GrowingCube.current(spark, f"{self.root}/cube", REDUCIBLE_DAILY, partials_schema(spark, REDUCIBLE_DAILY))
        return own if own.marker else dataclasses.replace(current_cube(spark, self.source_dir, REDUCIBLE_DAILY), root=own.root)

    def cells(self, spark: SparkSession) -> DataFrame:
        """The cube as questions see it."""
        known = F.when(F.col("avg_trip_distance__n") > 0, F.col("sum_trip_distance__sum"))
        cells = cubes.finalize(self.cube(spark).read(spark).withColumn("sum_trip_distance__sum", known), REDUCIBLE_DAILY)
        return cells.select(
            utc_date(REDUCIBLE_DAILY.output_time).alias("pickup_date"), *REDUCIBLE_DAILY.dims, "sum_trip_distance", "avg_total_amount", "trips"
        )

    def withdraw(self, spark: SparkSession, vendor: int) -> DataFrame:
        """Removes the vendor's trips from both, and returns how many each cell lost.

        The cube changes first and remembers for which archive version it did. If the job
        stops before the archive follows, the next call finds that mark and only writes the
        archive. Once both are done, the vendor has no trips left, and nothing is written."""
        version = self.archive_version(spark)
        archive = spark.read.parquet(version)
        theirs = F.col("vendorid").eqNullSafe(F.lit(vendor))
        step = digest(f"{version} {vendor}")
        removed = f"{self.root}/removed/{step}"
        archive_partials(archive.where(theirs), REDUCIBLE_DAILY).write.mode("overwrite").parquet(removed)
        lost = spark.read.parquet(removed)
        if not archive.where(theirs).isEmpty():
            cube = self.cube(spark)
            if cube.marker != step:
                cube.reduced(lost, step)
            publish_version(spark, archive.where(~theirs).write.parquet, f"{self.root}/archive")
        return lost.select(utc_date(CELL_TIME).alias("pickup_date"), *REDUCIBLE_DAILY.dims, F.col(ROWS).alias("trips_removed"))


def vendor_withdrawal(spark: SparkSession, source_dir: str, vendor: int = 4) -> DataFrame:
    """Withdraw a vendor's trips, and list every cell of the daily location cube that changed."""
    held = ArchiveWithCube(run_folder(spark, "withdrawal"), source_dir)
    lost = held.withdraw(spark, vendor)
    left = held.cells(spark)
    keys = ["pickup_date", *REDUCIBLE_DAILY.dims]
    same = [lost[k].eqNullSafe(left[k]) for k in keys]
    return lost.join(left, same, "left").select(
        *[lost[k] for k in keys],
        "trips_removed",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips_left"),
        "sum_trip_distance",
        "avg_total_amount",
    )
