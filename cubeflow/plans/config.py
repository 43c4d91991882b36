"""Cubes defined by configuration rather than code.

The ``cube_specs`` table lists cube versions: a name, a time column and
grain, dimensions, measures (``sum``, ``avg``, ``count``) and a merge mode.
The highest enabled version of a name is in force.  A version that names an
unknown column, a malformed measure or an unknown grain is reported and
skipped; it never fails the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeflow.functions.money import cents, mean
from cubeflow.functions.timeparse import cut, parse_instant
from cubeflow.operators import cubes
from cubeflow.operators.cubes import CubeSpec, Measure
from cubeflow.plans.archive import read_archive
from cubeflow.schema import TRIP_COLUMNS
from cubeflow.sinks.storage import run_folder
from cubeflow.sources.tables import read_table

log = logging.getLogger(__name__)

SPECS = "cube_specs"
FUNCTIONS = ["sum", "avg", "count"]
GRAINS = ["minute", "hour", "day"]


def _norm(c: Column) -> Column:
    return F.lower(F.trim(c))


def resolve_specs(specs: DataFrame, known_columns: list[str]) -> DataFrame:
    """One row per normalised spec name: the version in force and its status."""
    known = F.array(*[F.lit(c) for c in known_columns])
    s = specs.withColumn("_name", _norm(F.col("spec_name")))
    names = s.select("_name").distinct()
    best = (
        s.where(F.col("enabled"))
        .groupBy("_name")
        .agg(F.max_by(F.struct(*[F.col(c) for c in specs.columns]), F.struct("version", "updated_at")).alias("_s"))
    )
    r = names.join(best, "_name", "left")
    dims = F.transform(F.col("_s.dims"), lambda x: _norm(x))
    measures = F.col("_s.measures")
    unknown = (
        ~F.array_contains(known, _norm(F.col("_s.time_column")))
        | F.exists(dims, lambda d: ~F.array_contains(known, d))
        | F.exists(measures, lambda m: m["column"].isNotNull() & ~F.array_contains(known, _norm(m["column"])))
    )
    bad_measure = F.exists(
        measures,
        lambda m: ~m["fn"].isin(*FUNCTIONS)
        | ((m["fn"] == "count") & m["column"].isNotNull())
        | (m["fn"].isin("sum", "avg") & m["column"].isNull()),
    )
    bad_grain = F.col("_s.time_grain").isNotNull() & ~F.col("_s.time_grain").isin(*GRAINS)
    status = (
        F.when(F.col("_s").isNull(), F.lit("disabled"))
        .when(F.coalesce(unknown, F.lit(True)), F.lit("unknown_column"))
        .when(F.coalesce(bad_measure, F.lit(True)), F.lit("bad_measure"))
        .when(bad_grain, F.lit("bad_grain"))
        .otherwise(F.lit("ok"))
    )
    return r.select(
        F.col("_name").alias("spec_name"),
        F.col("_s.version").alias("version"),
        status.alias("status"),
        dims.alias("dims"),
        F.col("_s.time_grain").alias("time_grain"),
        F.col("_s.merge").alias("merge"),
        F.col("_s.time_column").alias("time_column"),
        F.col("_s.measures").alias("measures"),
        F.col("_s.cluster_desc").alias("cluster_desc"),
    )


def cube_specs_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which version of each configured cube is in force, and whether it is usable."""
    return resolve_specs(read_table(spark, source_dir, SPECS), TRIP_COLUMNS).select(
        "spec_name", "version", "status", "dims", "time_grain", "merge"
    )


def specs_in_force(spark: SparkSession, source_dir: str) -> list[CubeSpec]:
    """Usable specs as objects.  The configuration is a handful of rows, so it
    is read to the driver; skipped specs are logged with their status."""
    resolved = resolve_specs(read_table(spark, source_dir, SPECS), TRIP_COLUMNS).collect()
    out = []
    for r in sorted(resolved, key=lambda r: r["spec_name"]):
        if r["status"] != "ok":
            log.warning("cube spec %r skipped: %s", r["spec_name"], r["status"])
            continue
        out.append(
            CubeSpec(
                name=r["spec_name"],
                time_column=r["time_column"].strip().lower(),
                dims=tuple(r["dims"]),
                measures=tuple(
                    Measure(m["fn"], m["column"].strip().lower() if m["column"] else None, m["alias"])
                    for m in r["measures"]
                ),
                time_grain=r["time_grain"],
                merge=r["merge"],
                cluster_desc=(r["cluster_desc"] or "").strip().lower() or None,
            )
        )
    return out


def _spec_row(spec: CubeSpec, index: int, width: int) -> Column:
    """One exploded row of a trip for one spec: its cell and measure inputs."""
    t = cut(parse_instant(spec.time_column), spec.time_grain)
    vals = []
    for j in range(width):
        if j < len(spec.measures) and spec.measures[j].column:
            vals.append(cents(spec.measures[j].column).alias(f"m{j}"))
        else:
            vals.append(F.lit(None).cast("decimal(18,2)").alias(f"m{j}"))
    batch = F.col("batch_id") if spec.merge == "replace" else F.lit(None).cast("long")
    return F.struct(
        F.lit(index).alias("spec"),
        t.alias("cell_time"),
        F.array(*[F.col(d).cast("string") for d in spec.dims]).alias("dim_values"),
        batch.alias("batch"),
        *vals,
    )


def config_cubes(archive: DataFrame, specs: list[CubeSpec]) -> DataFrame:
    """All configured cubes in one pass: each deduplicated trip is exploded
    into one row per spec, and one aggregate builds every cube's cells."""
    if not specs:
        return archive.sparkSession.createDataFrame(
            [], "spec_name string, cell_time timestamp, dim_values array<string>, measure_values array<double>"
        )
    width = max(len(s.measures) for s in specs)
    needed = {"arrival_seq", "batch_id"}
    for s in specs:
        needed |= {s.time_column, *s.dims, *[m.column for m in s.measures if m.column]}
    rows = archive.select(*sorted(needed)).distinct()
    exploded = rows.select(F.explode(F.array(*[_spec_row(s, i, width) for i, s in enumerate(specs)])).alias("r")).select(
        "r.*"
    ).where(F.col("cell_time").isNotNull())
    ms = [f"m{j}" for j in range(width)]
    per_batch = exploded.groupBy("spec", "cell_time", "dim_values", "batch").agg(
        *[F.sum(m).alias(f"s{j}") for j, m in enumerate(ms)],
        *[F.count(m).alias(f"c{j}") for j, m in enumerate(ms)],
        F.count(F.lit(1)).alias("n"),
    )
    parts = [f"s{j}" for j in range(width)] + [f"c{j}" for j in range(width)] + ["n"]
    merged = per_batch.groupBy("spec", "cell_time", "dim_values").agg(
        F.max_by(F.struct(*parts), F.col("batch")).alias("_r"),
        *[F.sum(p).alias(f"_a_{p}") for p in parts],
    )
    name = F.lit(None).cast("string")
    values = F.lit(None).cast("array<double>")
    for i, s in enumerate(specs):
        pre = "_r." if s.merge == "replace" else "_a_"
        vals = []
        for j, m in enumerate(s.measures):
            if m.fn == "count":
                vals.append(F.col(f"{pre}n").cast("double"))
            elif m.fn == "sum":
                vals.append(F.col(f"{pre}s{j}").cast("double"))
            else:
                vals.append(mean(F.col(f"{pre}s{j}"), F.col(f"{pre}c{j}")))
        name = F.when(F.col("spec") == i, F.lit(s.name)).otherwise(name)
        values = F.when(F.col("spec") == i, F.array(*vals)).otherwise(values)
    return merged.select(name.alias("spec_name"), "cell_time", "dim_values", values.alias("measure_values"))


def spec_cubes_from_config(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every cube in force over the archive and store each under its
    spec name; the stored table is read back."""
    specs = specs_in_force(spark, source_dir)
    out = config_cubes(read_archive(spark, source_dir), specs)
    path = run_folder(spark, "spec_cubes")
    out.write.partitionBy("spec_name").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("spec_name", "cell_time", "dim_values", "measure_values")


LINEITEM_CUBE = CubeSpec(
    name="lineitem_monthly",
    time_column="ship_month",
    dims=("l_returnflag", "l_linestatus"),
    measures=(
        Measure("sum", "l_quantity", "sum_quantity"),
        Measure("avg", "l_extendedprice", "avg_extendedprice"),
        Measure("count", None, "lines"),
    ),
    time_alias="ship_month",
)


def lineitem_spec_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """A monthly cube over order lines by return flag and line status, built
    by the same cube engine as the trip cubes."""
    lines = read_table(spark, source_dir, "lineitem")
    months = lines.withColumn("ship_month", F.trunc(F.to_date("l_shipdate"), "month"))
    out = cubes.finalize(cubes.partials(months, LINEITEM_CUBE), LINEITEM_CUBE)
    return out.select(
        "ship_month",
        "l_returnflag",
        "l_linestatus",
        F.col("sum_quantity").cast("double"),
        "avg_extendedprice",
        "lines",
    )
