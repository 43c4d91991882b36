"""From topic records to typed trips: decode, explode lines, classify, validate.

The same functions run on a captured table of records (a backfill or audit)
and on each micro-batch of a live stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeflow.functions.text import comma_fields, is_header, payload_lines, strip_cr
from cubeflow.functions.validation import reject_reason, trip_values

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def distinct_records(messages: DataFrame, with_value: bool = True) -> DataFrame:
    """One row per (topic, partition, offset).

    Redelivered copies of a record are identical in every column, so a
    distinct over the needed columns removes them with a hash aggregate
    (partial aggregation on the map side) instead of a sort.
    """
    cols = RECORD_COLUMNS if with_value else [c for c in RECORD_COLUMNS if c != "value"]
    return messages.select(*cols).distinct()


def explode_lines(records: DataFrame) -> DataFrame:
    """One row per line of each payload, with its 0-based position.

    Trailing empty lines vanish, one trailing carriage return is removed,
    null and empty payloads give no row.
    """
    keep = [c for c in records.columns if c != "value"]
    return records.select(*keep, F.posexplode(payload_lines("value")).alias("line_no", "raw_line")).select(
        *keep, "line_no", strip_cr("raw_line").alias("line")
    )


def computed_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    The expressions are evaluated inside a Generate node
    (``inline(array(struct(...)))``).  Filter pushdown and project collapsing
    do not see through it, so a costly expression (a regex split, the
    validation rules) referenced by many later columns or by a later filter
    is not copied into each of them.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def classify_lines(lines: DataFrame, splitter: Callable[[Column], Column] = comma_fields) -> DataFrame:
    """Add ``kind`` (blank, header, data), ``field_count``, ``reason`` and the
    17 typed trip columns.  ``splitter`` turns a line into its fields with
    trailing empty fields dropped.  Only data lines carry a field count and a
    reason; typed values are meaningful for valid lines only.

    Each stage is computed once per row (see :func:`computed_once`): the
    split, then the typed values, then the checks that read them.
    """
    base = lines.columns
    staged = computed_once(lines, _fields=splitter(F.col("line")))
    f = F.col("_fields")
    typed = dict(trip_values(f))
    staged = computed_once(staged, _header=is_header(f), **typed)
    is_data = (F.col("line") != "") & ~F.col("_header")
    checks = {
        "kind": F.when(F.col("line") == "", F.lit("blank"))
        .when(F.col("_header"), F.lit("header"))
        .otherwise(F.lit("data")),
        "field_count": F.when(is_data, F.size(f)),
        "reason": F.when(is_data, reject_reason(f, {name: F.col(name) for name in typed})),
    }
    out = computed_once(staged, **checks)
    return out.select(*base, *checks.keys(), *typed.keys())


def valid_trips(classified: DataFrame) -> DataFrame:
    return classified.where((F.col("kind") == "data") & F.col("reason").isNull())


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where((F.col("kind") == "data") & F.col("reason").isNotNull())


def parse_feed(records: DataFrame) -> DataFrame:
    """Records (with or without ``batch_id``) to classified lines."""
    return classify_lines(explode_lines(records))
