"""Chooses which cubes to store, so that questions about trips read as few rows as possible."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeflow.functions.money import cents
from cubeflow.functions.timeparse import floor_to
from cubeflow.plans.archive import built_once, read_archive, valid_pickup_rows
from cubeflow.presets import PICKUP_TS

DIMS = ("payment_type", "pulocationid", "ratecodeid")
#: From fine to coarse; a grouping without time has only its dims.
TIMES = ("hour", "day", "none")
GROUPINGS = [(time, dims) for time in TIMES for n in range(len(DIMS) + 1) for dims in combinations(DIMS, n)]


def answers(stored: tuple, asked: tuple) -> bool:
    """Whether a stored grouping holds all that another one needs."""
    return TIMES.index(stored[0]) <= TIMES.index(asked[0]) and set(asked[1]) <= set(stored[1])


def choose(sizes: Sequence[int], reads: np.ndarray, unstored: int, budget: float) -> list[int]:
    """Which groupings to store: at least 1 - 1/e of the largest saving that fits the budget.

    ``reads[i, j]`` is what question j reads if i is stored. Every choice of up to three groupings is
    tried as a start; then the grouping that saves most for its size is added while one fits."""
    size = np.array(sizes, float)
    everything = frozenset(range(len(size)))
    best, best_cost = [], float(unstored * reads.shape[1])
    for start in (s for n in range(4) for s in combinations(sorted(everything), n)):
        room = budget - size[list(start)].sum()
        if room < 0:
            continue
        chosen = list(start)
        read = np.minimum(reads[chosen].min(axis=0), unstored) if chosen else np.full(reads.shape[1], float(unstored))
        # Shorter starts are whole choices of their own.
        left = np.array(sorted(everything - set(chosen))) if len(start) == 3 else np.array([], int)
        while len(left := left[size[left] <= room]):
            gain = read.sum() - np.minimum(reads[left], read).sum(axis=1)
            at = int(np.argmax(gain / np.maximum(size[left], 1)))
            if gain[at] <= 0:
                break
            chosen.append(int(left[at]))
            room -= size[left[at]]
            read = np.minimum(read, reads[left[at]])
            left = np.delete(left, at)
        if read.sum() < best_cost:
            best, best_cost = chosen, read.sum()
    return sorted(best)


def finest_cells(trips: DataFrame) -> DataFrame:
    """One row per hour and combination of all dims; every grouping adds up from these."""
    return trips.groupBy(floor_to(PICKUP_TS, "hour").alias("hour"), *DIMS).agg(F.count("*").alias("trips"), F.sum(cents("total_amount")).alias("total_amount"))


def keys(time: str, dims: Sequence[str]) -> list[str]:
    return [*([] if time == "none" else [time]), *dims]


def grouping_sizes(cells: DataFrame) -> list[int]:
    """The exact number of rows of every grouping, in one pass over the cells."""
    columns = ["hour", "day", *DIMS]
    sets = cells.groupingSets([[F.col(c) for c in keys(*g)] for g in GROUPINGS], *columns).agg(F.grouping_id().alias("grouping"))
    counted = {row["grouping"]: row["count"] for row in sets.groupBy("grouping").count().collect()}
    number = lambda held: sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in held)
    return [counted.get(number(keys(*g)), 0) if keys(*g) else 1 for g in GROUPINGS]


def select_cubes(spark: SparkSession, source_dir: str, share: float = 0.1) -> DataFrame:
    """Chooses groupings whose rows together are at most ``share`` of the trips, and stores them."""
    columns = [*DIMS, "total_amount"]
    cells = built_once(spark, source_dir, "finest_cells", lambda: finest_cells(valid_pickup_rows(read_archive(spark, source_dir), columns)))
    cells = cells.withColumn("day", floor_to("hour", "day"))
    trips = cells.agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]
    sizes = grouping_sizes(cells)
    reads = np.array([[min(size, trips) if answers(g, asked) else trips for asked in GROUPINGS] for g, size in zip(GROUPINGS, sizes)], float)
    stored = choose(sizes, reads, trips, trips * share)
    for i in stored:
        build = lambda: cells.groupBy(*keys(*GROUPINGS[i])).agg(F.sum("trips").alias("trips"), F.sum("total_amount").alias("total_amount"))
        built_once(spark, source_dir, "by_" + "_".join(keys(*GROUPINGS[i]) or ["nothing"]), build)
    least = reads[stored].min(axis=0) if stored else np.full(len(GROUPINGS), trips)
    rows = [(time, list(dims), sizes[i], i in stored, int(least[i])) for i, (time, dims) in enumerate(GROUPINGS)]
    return spark.createDataFrame(rows, "time_grain string, dims array<string>, rows long, stored boolean, read_rows long")


def cube_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which groupings of trips to store within a tenth of their rows, and what each question then reads."""
    return select_cubes(spark, source_dir)
