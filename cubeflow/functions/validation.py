"""Validation of split trip fields and their typed projection.

A line is valid when it has exactly 17 fields, every integer field is an
optionally signed whole number within 32 bits, every floating-point field is a
finite decimal number below 1e16 in magnitude, and the pickup time is a real
calendar instant (see :mod:`cubeflow.functions.timeparse`).  The first failing
rule names the reject reason.  Spaces around numbers are tolerated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cubeflow.functions.timeparse import parse_instant
from cubeflow.schema import FIELD_COUNT, PICKUP_POSITION, TRIP_FIELDS

FIELD_COUNT_REASON = "field_count"
BAD_NUMBER_REASON = "bad_number"
BAD_TIMESTAMP_REASON = "bad_timestamp"

_WHOLE = r" *[+-]?0*[0-9]{1,10} *"
_DECIMAL = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_TEXT = r"[^\n]*"
_DOUBLE_LIMIT = 1e16

# The shape of a valid line, one pattern per field in wire order, over the
# fields joined by a newline (which no field of a line can contain): a single
# regular expression instead of one per field.
LINE_SHAPE = (
    "^"
    + "\n".join(
        _TEXT if kind == "string" else (_WHOLE if kind == "int" else _DECIMAL) for _, kind in TRIP_FIELDS
    )
    + "\\z"
)


def numbers_ok(fields: Column, typed: dict[str, Column]) -> Column:
    """Every integer field is a whole number within 32 bits and every
    floating-point field a finite decimal below 1e16 in magnitude."""
    shape = F.array_join(fields, "\n").rlike(LINE_SHAPE)
    checks = [shape]
    for name, kind in TRIP_FIELDS:
        if kind == "int":
            checks.append(typed[name].isNotNull())
        elif kind == "double":
            checks.append(F.abs(typed[name]) < F.lit(_DOUBLE_LIMIT))
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def reject_reason(fields: Column, typed: dict[str, Column] | None = None) -> Column:
    """Null for a valid trip line, else the first failing rule.

    ``typed`` may pass the already parsed trip values (see
    :func:`trip_values`) so that each field is cast once.
    """
    typed = typed or dict(trip_values(fields))
    return (
        F.when(F.size(fields) != FIELD_COUNT, F.lit(FIELD_COUNT_REASON))
        .when(~numbers_ok(fields, typed), F.lit(BAD_NUMBER_REASON))
        .when(parse_instant(F.get(fields, PICKUP_POSITION)).isNull(), F.lit(BAD_TIMESTAMP_REASON))
    )


def trip_values(fields: Column) -> list[tuple[str, Column]]:
    """The 17 trip columns taken by position: numbers trimmed and parsed,
    strings kept exactly as sent."""
    out = []
    for i, (name, kind) in enumerate(TRIP_FIELDS):
        f = F.get(fields, i)
        out.append((name, f if kind == "string" else F.trim(f).try_cast(kind)))
    return out
