"""OLAP cubes described by a :class:`CubeSpec` and kept as additive partials.

A cube cell is (time cut to a grain, dimension values).  Measures are ``sum``,
``avg`` and ``count``.  A cell is stored as *partials*: per measure an exact
sum (integers as BIGINT, amounts as DECIMAL cents) and, for ``avg``, the
count of values, plus the cell's row count.  Partials are distributive, so

* a later batch can be merged exactly (``accumulate``),
* a keyed upsert, where the last batch holding a cell replaces it, is a
  ``max_by`` over per-batch partials (``replace``),
* any coarser query (a day instead of an instant, fewer dimensions) is a
  re-aggregation of stored partials, never a mean of means.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubeflow.functions.money import cents, mean
from cubeflow.functions.timeparse import cut, parse_instant

ROWS = "cell_rows"
CELL_TIME = "cell_time"


@dataclass(frozen=True)
class Measure:
    fn: str
    column: str | None
    alias: str

    def partial_columns(self) -> list[str]:
        if self.fn == "sum":
            return [f"{self.alias}__sum"]
        if self.fn == "avg":
            return [f"{self.alias}__sum", f"{self.alias}__n"]
        return []


@dataclass(frozen=True)
class CubeSpec:
    """What a cube groups by and what it measures.

    ``time_column`` holds an instant (TIMESTAMP); ``time_grain`` cuts it to
    minute, hour or day, or keeps it when None.  ``cluster_desc`` names the
    dimension stored in descending order inside one time.
    """

    name: str
    time_column: str
    dims: tuple[str, ...]
    measures: tuple[Measure, ...]
    time_grain: str | None = None
    merge: str = "accumulate"
    cluster_desc: str | None = None
    time_alias: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def output_time(self) -> str:
        return self.time_alias or self.time_column

    def partial_columns(self) -> list[str]:
        out = []
        for m in self.measures:
            out += m.partial_columns()
        return out + [ROWS]

    def cluster_order(self) -> list[Column]:
        order = [F.col(CELL_TIME).asc()]
        for d in self.dims:
            order.append(F.col(d).desc() if d == self.cluster_desc else F.col(d).asc())
        return order


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(
        df.schema[column].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    )


def partial_aggs(df: DataFrame, spec: CubeSpec) -> list[Column]:
    aggs = []
    for m in spec.measures:
        if m.fn in ("sum", "avg"):
            if _is_integral(df, m.column):
                v = F.col(m.column).cast("long")
            else:
                v = cents(m.column)
            aggs.append(F.sum(v).alias(f"{m.alias}__sum"))
            if m.fn == "avg":
                aggs.append(F.count(v).alias(f"{m.alias}__n"))
    aggs.append(F.count(F.lit(1)).alias(ROWS))
    return aggs


def cell_time(df: DataFrame, spec: CubeSpec) -> Column:
    """The spec's time column as an instant cut to its grain; a text column
    is read with the trip time rule (null when not a valid time)."""
    t = F.col(spec.time_column)
    if isinstance(df.schema[spec.time_column].dataType, T.StringType):
        t = parse_instant(t)
    return cut(t, spec.time_grain)


def cell_columns(spec: CubeSpec, df: DataFrame | None = None) -> list[Column]:
    t = cell_time(df, spec) if df is not None else cut(spec.time_column, spec.time_grain)
    return [t.alias(CELL_TIME)] + [F.col(d) for d in spec.dims]


def cell_keys(spec: CubeSpec) -> list[str]:
    return [CELL_TIME, *spec.dims]


def partials(df: DataFrame, spec: CubeSpec, batch_column: str | None = None) -> DataFrame:
    """Per-cell partials of ``df`` (one row per cell, or per cell and batch).

    A hash aggregate with map-side partial aggregation: a hot dimension value
    is combined inside each task before the shuffle.
    """
    keys = cell_columns(spec, df) + ([F.col(batch_column)] if batch_column else [])
    out = df.groupBy(*keys).agg(*partial_aggs(df, spec))
    if isinstance(df.schema[spec.time_column].dataType, T.StringType):
        out = out.where(F.col(CELL_TIME).isNotNull())
    return out


def merge_partials(
    parts: DataFrame, spec: CubeSpec, mode: str, batch_column: str = "batch_id", keep_batch: bool = False
) -> DataFrame:
    """Combine partials of the same cell.

    ``accumulate`` adds them; ``replace`` keeps the partials of the largest
    batch holding the cell, as a keyed upsert per batch would leave them.
    With ``keep_batch`` the newest batch id of each cell is kept as well.
    """
    keys = cell_keys(spec)
    cols = spec.partial_columns()
    extra = [F.max(batch_column).alias(batch_column)] if keep_batch else []
    tail = [batch_column] if keep_batch else []
    if mode == "accumulate":
        return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols], *extra)
    if mode == "replace":
        latest = [F.max_by(c, batch_column).alias(c) for c in cols]
        return parts.groupBy(*keys).agg(*latest, *extra).select(*keys, *cols, *tail)
    raise ValueError(f"unknown merge mode {mode!r}")


def finalize(parts: DataFrame, spec: CubeSpec, keep_rows: str | None = None) -> DataFrame:
    """Turn partials into measures: sums as BIGINT (integers) or DOUBLE
    (amounts), means as sum / count, counts as BIGINT."""
    cols = [F.col(CELL_TIME).alias(spec.output_time), *[F.col(d) for d in spec.dims]]
    types = dict(parts.dtypes)
    for m in spec.measures:
        if m.fn == "count":
            cols.append(F.col(ROWS).alias(m.alias))
        elif m.fn == "sum":
            s = F.col(f"{m.alias}__sum")
            integral = types[f"{m.alias}__sum"] in ("bigint", "int")
            cols.append((s.cast("long") if integral else s.cast("double")).alias(m.alias))
        else:
            cols.append(mean(F.col(f"{m.alias}__sum"), F.col(f"{m.alias}__n")).alias(m.alias))
    if keep_rows:
        cols.append(F.col(ROWS).alias(keep_rows))
    return parts.select(*cols)


def build(df: DataFrame, spec: CubeSpec, mode: str | None = None, batch_column: str = "batch_id") -> DataFrame:
    """Cube of ``df`` under ``spec`` (partials, merged, not finalized)."""
    mode = mode or spec.merge
    if mode == "accumulate":
        return partials(df, spec)
    return merge_partials(partials(df, spec, batch_column), spec, "replace", batch_column)


def rollup(
    parts: DataFrame,
    spec: CubeSpec,
    grain: str | None,
    dims: list[str],
    where: Column | None = None,
    time_name: str = CELL_TIME,
) -> DataFrame:
    """Answer a coarser query from stored partials: cut the cell time to
    ``grain`` and keep only ``dims``.  Exact because partials are additive."""
    src = parts if where is None else parts.where(where)
    cols = spec.partial_columns()
    return src.groupBy(cut(CELL_TIME, grain).alias(time_name), *dims).agg(*[F.sum(c).alias(c) for c in cols])
