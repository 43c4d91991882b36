"""Splitting payloads into lines and lines into fields, with built-in expressions.

Two field splitters exist because the two inputs differ: topic payloads are
split on every comma (quotes carry no meaning there), while landing files are
CSV files that may quote fields (RFC 4180).  Both drop trailing empty fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cubeflow.schema import HEADER_MARKER, HEADER_MARKER_POSITION

# One CSV field followed by its separator: a quoted field (a doubled quote
# stands for one quote) or a run of non-comma characters.
_CSV_FIELD = r'("(?:[^"]|"")*"|[^,]*)(?:,|\z)'
_QUOTED = r'^"(?:[^"]|"")*"\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_lines(value: Column | str) -> Column:
    """Lines of a binary payload decoded as UTF-8 and split on ``\\n``.

    Trailing empty lines vanish; a null payload gives null and an empty one an
    empty array, so ``posexplode`` yields no row for either.
    """
    text = _col(value).cast("string")
    body = F.regexp_replace(text, r"\n+\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))


def strip_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def drop_trailing_empty(fields: Column) -> Column:
    """Drop empty strings at the end of an array of fields."""
    pos_from_end = F.array_position(F.reverse(F.transform(fields, lambda x: x != "")), True)
    keep = F.when(pos_from_end == 0, F.lit(0)).otherwise(F.size(fields) - pos_from_end + 1)
    return F.slice(fields, F.lit(1), keep)


def comma_split(line: Column | str) -> Column:
    """Split on every comma, no quoting (trailing empty fields kept)."""
    return F.split(_col(line), ",", -1)


def csv_split(line: Column | str) -> Column:
    """Split on commas outside double quotes and unquote quoted fields.

    Trailing empty fields are kept, and one more follows where the line does not end with a comma."""
    raw = F.regexp_extract_all(_col(line), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda x: F.when(
            x.rlike(_QUOTED), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(x),
    )


def comma_fields(line: Column | str) -> Column:
    """Split on every comma, no quoting, trailing empty fields dropped.

    Trailing commas are cut with one regular expression before the split, so
    no higher-order function runs per line."""
    body = F.regexp_replace(_col(line), r",+\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ",", -1))


def is_header(fields: Column) -> Column:
    """A header names the fields; its fifth field is exactly ``trip_distance``."""
    return F.coalesce(F.get(fields, HEADER_MARKER_POSITION) == F.lit(HEADER_MARKER), F.lit(False))


def line_kind(line: Column | str) -> Column:
    """``blank`` for an empty line, ``header`` for a header, else ``data``."""
    c = _col(line)
    return (
        F.when(c == "", F.lit("blank"))
        .when(is_header(F.split(c, ",", -1)), F.lit("header"))
        .otherwise(F.lit("data"))
    )


def non_blank_line_count(value: Column | str) -> Column:
    """Number of non-blank lines in a payload, 0 for a null or empty one."""
    lines = F.transform(payload_lines(value), lambda x: strip_cr(x))
    return F.coalesce(F.size(F.filter(lines, lambda x: x != "")), F.lit(0))


def csv_fields(line: Column | str) -> Column:
    """Quote-aware split with trailing empty fields dropped."""
    return drop_trailing_empty(csv_split(line))


def all_csv_fields(line: Column | str) -> Column:
    """Quote-aware split into exactly the fields that the line has, empty ones at its end included."""
    fields = csv_split(line)
    return F.slice(fields, F.lit(1), F.size(fields) - F.when(F.endswith(_col(line), F.lit(",")), 0).otherwise(1))
