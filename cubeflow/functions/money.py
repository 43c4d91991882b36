"""Exact sums of amounts given with two decimals.

Summing doubles depends on the order in which a shuffle delivers rows.  Amounts
are therefore summed as DECIMAL(18,2) (exact in cents for any magnitude a
valid line may carry) and only the final value is turned into a double.  An
amount that does not fit stops the job: leaving it out would make a sum wrong
without a sign of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def cents(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    misfit = F.raise_error(F.concat(F.lit("not an amount that DECIMAL(18,2) holds: "), col.cast("string")))
    return F.when(col.isNotNull(), F.coalesce(col.try_cast(CENTS), misfit.cast(CENTS)))


def mean(total: Column, count: Column) -> Column:
    """``total / count`` as a double, null when the count is zero."""
    return F.when(count > 0, total.cast("double") / count)
