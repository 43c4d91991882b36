"""All combinations of attribute values that cover a minimum of rows, without the full cube.

Combinations grow by one attribute at a time. A combination that covers too few rows is
not extended, as no longer one could cover more. At each level only rows inside the kept
combinations are counted. Each set of attributes has at most ``one_in`` combinations that
cover one in ``one_in`` rows, so the kept ones are few, whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequent_combinations(
    rows: DataFrame, attributes: list[str], sums: list[str], one_in: int, keep: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """One row per combination with its attributes (null where it leaves them open), ``rows`` and ``sums``.

    ``keep`` stores a table under a name and returns it as read back. Attributes with
    many values should come first: they rule out most combinations early.
    """
    counts = [F.sum(c).alias(c) for c in ["rows", *sums]]
    base = keep(rows.groupBy(*attributes).agg(F.count("*").alias("rows"), *[F.sum(c).alias(c) for c in sums]), "base")
    total = base.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    # ``held`` has a bit for each attribute that a combination fixes.
    every = range(1 << len(attributes))

    def fixed(held: Column, i: int) -> Column:
        return F.when(held.bitwiseAND(1 << i) != 0, F.col(attributes[i]))

    def frequent(inside: DataFrame) -> DataFrame:
        values = [fixed(F.col("held"), i).alias(a) for i, a in enumerate(attributes)]
        return inside.groupBy("held", *values).agg(*counts).where(F.col("rows") * one_in >= total)

    found = frequent(base.withColumn("held", F.lit(0))).where("rows > 0")
    kept = None
    for size in range(1, len(attributes) + 1):
        shorter = F.array(*[F.lit(held) for held in every if held.bit_count() == size - 1])
        inside = base.withColumn("parent", F.explode(shorter))
        if kept is not None:
            parents = kept.select(F.col("held").alias("parent"), *[F.col(a).alias(f"in_{a}") for a in attributes])
            same = inside["parent"] == parents["parent"]
            for i, a in enumerate(attributes):
                same &= fixed(inside["parent"], i).eqNullSafe(parents[f"in_{a}"])
            # At most ``one_in`` combinations for each of the attribute sets.
            inside = inside.join(F.broadcast(parents), same, "left_semi")
        # Only later attributes are added, so each combination is reached once.
        later = [F.when(F.col("parent") < 1 << i, F.col("parent").bitwiseOR(1 << i)) for i in range(len(attributes))]
        kept = keep(frequent(inside.withColumn("held", F.explode(F.array_compact(F.array(*later))))), f"combinations_of_{size}")
        found = found.unionByName(kept)
    return found.drop("held")
