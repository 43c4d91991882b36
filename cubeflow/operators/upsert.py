"""Keyed tables where a later arrival replaces an earlier row with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple.

    Expressed as the largest struct that begins with ``order``, so the winner is
    found by an aggregate with map-side partial aggregation instead of a window
    that would shuffle and sort every row of a hot key into one task.  Each
    column travels once, also those that both order the rows and are kept.
    """
    keep = keep or [c for c in df.columns if c not in key]
    row = F.struct(*dict.fromkeys([*order, *keep]))
    return df.groupBy(*key).agg(F.max(row).alias("_w")).select(
        *key, *[F.col(f"_w.{c}").alias(c) for c in keep]
    )
