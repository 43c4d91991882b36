"""Samples documents so that sources, languages and topics reach target shares of the tokens.

Iterative proportional fitting scales the tokens of each combination until every
column has its target shares. Only Spark's own functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeflow.llm.tables import WHITE_SPACE, set_aside, stored

#: By how much each column's shares are levelled: 1 keeps them, 0 makes all values equal.
LEVELLING = {"source": 0.7, "lang": 0.9, "topic": 1.0}
#: The share of all words that stays when columns are levelled.
LEVELLED_KEEP = 0.85


def topic_of(text: Column) -> Column:
    """A coarse topic, from words that mark it."""
    return (
        F.when(text.rlike(r"(?i)\b(licen[cs]e|copyright|warranty|liability)\b"), "legal")
        .when(text.rlike(r"[A-Za-z0-9]@[A-Za-z0-9]"), "correspondence")
        .otherwise("general")
    )


def rake(cells: DataFrame, shares: Mapping[str, float | Mapping[str, float]], rounds: int = 8) -> DataFrame:
    """``cells`` (one row for each combination of values, with ``tokens``) with ``weight``, the
    tokens that the combination should have.

    ``shares`` has for each column either a levelling exponent or the share of each value;
    a value without one gets none. Shares of values that do not occur go to the others.
    """
    wanted = {}
    for column, share in shares.items():
        total = F.sum("tokens").over(Window.partitionBy(column))
        if isinstance(share, Mapping):
            listed = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
            value = F.coalesce(F.get(F.map_values(F.map_filter(listed, lambda k, _: k == F.col(column))), F.lit(0)), F.lit(0.0))
        else:
            value = F.pow(total, F.lit(float(share)))
        cells = cells.withColumn(f"total_{column}", total).withColumn(f"wanted_{column}", value)
        wanted[column] = F.sum(F.col(f"wanted_{column}") * F.col("tokens") / F.col(f"total_{column}")).alias(column)
    cells = stored(cells, "mixing-cells")
    sums = cells.agg(F.sum("tokens").alias("all"), *wanted.values()).first()
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(rounds):
        for column in shares:
            present = F.sum("weight").over(Window.partitionBy(column))
            goal = F.col(f"wanted_{column}") * F.lit(float(sums["all"] or 0) / (sums[column] or 1.0))
            cells = cells.withColumn("weight", F.when(present > 0, F.col("weight") * goal / present).otherwise(0.0))
    return cells.select(*shares, "tokens", "weight")


def scale_for(cells: DataFrame, keep: float) -> float:
    """The factor for the weights of ``cells`` with which the share ``keep`` of all tokens is drawn,
    where no combination gives more than it has.

    Each step takes the combinations that the last factor uses up as whole and shares the
    rest among the others, so the factor only grows, and stops at the exact one.
    """
    scale = 0.0
    while True:
        whole = F.col("weight") * scale >= F.col("tokens")
        used, rest, total = cells.agg(F.sum(F.when(whole, F.col("tokens")).otherwise(0)), F.sum(F.when(whole, 0.0).otherwise(F.col("weight"))), F.sum("tokens")).first()
        if not rest or (following := (keep * total - used) / rest) <= scale * (1 + 1e-9):
            return scale
        scale = following


def mix_documents(
    docs: DataFrame,
    shares: Mapping[str, float | Mapping[str, float]] = LEVELLING,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 17,
    keep: float = 0.5,
) -> DataFrame:
    """Each row of ``docs`` (as struct ``doc``) with its ``n_tokens`` (words), ``probability``
    and whether it is ``sampled``.

    About the share ``keep`` of all words is sampled. Combinations too small for their
    part of it are kept whole, and the others make up for them; so the more is kept, the
    closer the shares stay to those of ``docs``. The draw depends on the id, text and ``seed`` alone, so repeated rows share
    it. A null value is a value of its own; a column that ``docs`` lacks counts as null,
    but ``topic`` is then taken from the text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    columns = {c: F.col(f"`{c}`").cast("string") if c in docs.columns else topic_of(text) if c == "topic" else F.lit(None).cast("string") for c in shares}
    frame, doc = set_aside(
        docs,
        n_tokens=F.size(F.array_remove(F.split(text, WHITE_SPACE + "+"), "")).cast("long"),
        draw=F.pmod(F.xxhash64(F.col(id_column), text, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52)),
        **{c: F.coalesce(v, F.lit("\0")) for c, v in columns.items()},
    )
    cells = frame.groupBy(*shares).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    cells = stored(rake(cells, shares), "mixing-weights")
    rate = F.least(F.col("weight") * scale_for(cells, keep) / F.col("tokens"), F.lit(1.0))
    frame = frame.join(cells.select(*shares, rate.alias("rate")), list(shares), "left")
    probability = F.coalesce("rate", F.lit(0.0))
    return frame.select(doc, "n_tokens", *[F.nullif(F.col(c), F.lit("\0")).alias(c) for c in shares], probability.alias("probability"), (F.col("draw") < probability).alias("sampled"))


def sample_mixture(docs: DataFrame, shares: Mapping[str, float | Mapping[str, float]] = LEVELLING, seed: int = 17, keep: float = LEVELLED_KEEP) -> DataFrame:
    """The sampled documents, with the columns of ``docs``."""
    return mix_documents(docs, shares, seed=seed, keep=keep).where("sampled").select("doc.*")
