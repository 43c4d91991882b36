"""Answers questions about trips from the smallest stored cube that can answer them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeflow.functions.money import mean
from cubeflow.functions.timeparse import cut
from cubeflow.operators.cubes import CELL_TIME, CubeSpec, Measure
from cubeflow.plans.archive import LOCATION_DAILY, PAYMENT_HOURLY, current_cube
from cubeflow.presets import LOCATION_CUBE, PAYMENT_CUBE

#: From fine to coarse; None keeps the exact time.
GRAINS = (None, "minute", "hour", "day")
STORED_CUBES = {
    "archive_payment_cube": PAYMENT_CUBE,
    "payment_cube_hourly": PAYMENT_HOURLY,
    "archive_location_cube": LOCATION_CUBE,
    "location_cube_daily": LOCATION_DAILY,
}


@dataclass(frozen=True)
class Question:
    """One measure for each time (minute, hour, day or none) and combination of ``dims``,
    over the trips whose columns have the values in ``where``."""

    measure: str
    per: str | None = None
    dims: tuple[str, ...] = ()
    where: dict[str, int] = field(default_factory=dict)


def measure_of(spec: CubeSpec, name: str) -> Measure | None:
    return next((m for m in spec.measures if m.alias == name), None)


def can_answer(spec: CubeSpec, question: Question) -> bool:
    """Whether the cube holds the measure and every column asked for, with time at least as fine."""
    fine = question.per is None or GRAINS.index(spec.time_grain) <= GRAINS.index(question.per)
    return fine and measure_of(spec, question.measure) is not None and {*question.dims, *question.where} <= set(spec.dims)


def smallest_cube(question: Question, cells: dict[str, int], specs: dict[str, CubeSpec] = STORED_CUBES) -> str | None:
    """The name of the cube with the fewest ``cells`` that can answer, the first by alphabet of equal ones."""
    return min((name for name in cells if can_answer(specs[name], question)), key=lambda name: (cells[name], name), default=None)


def answer(parts: DataFrame, spec: CubeSpec, question: Question) -> DataFrame:
    """``cell_time`` (if asked for), ``dims`` and ``value`` from the stored partials of a cube."""
    for column, value in question.where.items():
        parts = parts.where(F.col(column) == value)
    measure = measure_of(spec, question.measure)
    time = [cut(CELL_TIME, question.per).alias(CELL_TIME)] if question.per else []
    sums = [F.sum(column) for column in measure.partial_columns()]
    value = mean(*sums) if measure.fn == "avg" else sums[0].cast("double")
    return parts.groupBy(*time, *question.dims).agg(value.alias("value"))


def answer_from_cubes(spark: SparkSession, source_dir: str, questions: dict[int, Question]) -> DataFrame:
    """All questions, each with the ``cube`` that answered it. One that no cube can answer
    gives a row with nothing but its number."""
    stored = {name: current_cube(spark, source_dir, spec).read(spark) for name, spec in STORED_CUBES.items()}
    cells = {name: parts.count() for name, parts in stored.items()}
    dims = sorted({dim for spec in STORED_CUBES.values() for dim in spec.dims})
    schema = f"question int, cube string, {CELL_TIME} timestamp, {''.join(f'{dim} int, ' for dim in dims)}value double"
    answers = spark.createDataFrame([], schema)
    for number, question in questions.items():
        name = smallest_cube(question, cells)
        if name is None:
            rows = spark.range(1).select(F.lit(number).alias("question"))
        else:
            rows = answer(stored[name], STORED_CUBES[name], question).select(F.lit(number).alias("question"), F.lit(name).alias("cube"), "*")
        answers = answers.unionByName(rows, allowMissingColumns=True)
    return answers


QUESTIONS = {
    1: Question("avg_total_amount", "day", ("ratecodeid",)),
    2: Question("sum_passenger_count", "hour", where={"payment_type": 1}),
    3: Question("sum_trip_distance", None, ("pulocationid",), {"ratecodeid": 1}),
    4: Question("sum_trip_distance", "hour"),
    5: Question("sum_passenger_count", "minute"),
    6: Question("avg_total_amount", "day", ("payment_type", "pulocationid")),
}


def cube_query_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """A day's mean totals, an hour's passengers and other questions, each from the smallest cube that can answer it."""
    return answer_from_cubes(spark, source_dir, QUESTIONS).select("question", "cube", CELL_TIME, "ratecodeid", "pulocationid", "value")
