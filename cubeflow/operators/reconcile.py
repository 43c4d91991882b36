"""Finds the rows in which a table differs from the one it was copied from.

Both sides get a digest for each range of offsets. Ranges form a tree: the digests of
small ranges add up to those of large ones. From the top, only ranges that differ are
opened, and single rows are compared in the smallest of these alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Offsets in a range of each level, as powers of two, from large to small.
LEVELS = (20, 14, 8)
SOURCE = ["topic", "partition"]


def _range(level: int):
    return F.shiftright("offset", level).alias("range")


def range_digests(rows: DataFrame, columns: list[str]) -> DataFrame:
    """A digest for each smallest range; it does not depend on the order of rows, and repeated rows count."""
    row = F.xxhash64(*columns).cast("decimal(38,0)")
    return rows.groupBy(*SOURCE, _range(LEVELS[-1])).agg(F.sum(row).alias("digest"), F.count("*").alias("rows"))


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """The smallest ranges whose digests differ."""
    open_ranges = None
    for level in LEVELS:
        shift = level - LEVELS[-1]
        parts = []
        for side in (left, right):
            if open_ranges is not None:
                above = F.shiftright("range", last - LEVELS[-1])
                side = side.withColumn("above", above).join(open_ranges.withColumnRenamed("range", "above"), [*SOURCE, "above"], "left_semi")
            digests = side.groupBy(*SOURCE, F.shiftright("range", shift).alias("range"))
            parts.append(digests.agg(F.sum("digest").alias("digest"), F.sum("rows").alias("rows")))
        # A range is fine if both sides have it with the same digest.
        both = parts[0].unionByName(parts[1]).groupBy(*SOURCE, "range", "digest", "rows").count()
        open_ranges = both.where("count = 1").select(*SOURCE, "range").distinct()
        last = level
    return open_ranges


def find_faults(source: DataFrame, copy: DataFrame, columns: list[str], digests: DataFrame | None = None) -> DataFrame:
    """The keys (topic, partition, offset, line_no) in which ``copy`` differs from ``source``.

    ``fault`` is lost (no row), doubled (several) or changed; ``changed_columns`` names the
    ``columns`` that differ. The rest are the columns of ``source``. ``digests``, if they were stored with the copy, save
    a scan of it.
    """
    key = [*SOURCE, "offset", "line_no"]
    compared = [*key, *columns]
    ranges = differing_ranges(range_digests(source, compared), range_digests(copy, compared) if digests is None else digests)
    suspects = lambda rows: rows.withColumn("range", _range(LEVELS[-1])).join(ranges, [*SOURCE, "range"], "left_semi").drop("range")
    copies = suspects(copy).groupBy(*key).agg(F.count("*").alias("copies"), F.first(F.struct(*columns)).alias("copy"))
    rows = suspects(source).join(copies, key, "left")
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"copy.{c}")), F.lit(c)) for c in sorted(columns)]))
    rows = rows.withColumn("changed_columns", F.when(F.col("copies") == 1, changed).otherwise(F.array().cast("array<string>")))
    fault = F.when(F.col("copies").isNull(), "lost").when(F.col("copies") > 1, "doubled").when(F.size("changed_columns") > 0, "changed")
    return rows.withColumn("fault", fault).where("fault is not null").drop("copies", "copy")
