"""Connected components of a graph whose edges no single machine has to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeflow.llm.tables import stored


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``count`` - 1 with edges ``a`` - ``b``, the smallest node each one reaches."""
    roots = np.arange(count)
    while True:
        x, y = roots[a], roots[b]
        if (x == y).all():
            return roots
        low = np.minimum(x, y)
        np.minimum.at(roots, x, low)
        np.minimum.at(roots, y, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Joins the neighbours of each node (the larger ones, or the smaller ones and the node)
    to the smallest among them and the node."""
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(least, "a")
    if larger_only:
        found = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        found = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return found.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for each node of ``edges``
    (columns ``a`` and ``b``) but the smallest ones themselves.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond". A node with very many edges is split, as each
    step only joins a minimum to them.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "components")
    while True:
        # Done when each node has one edge, and that leads to a node without one.
        nodes = edges.groupBy("a").agg(F.count("*").alias("edges"))
        state = edges.join(nodes.withColumnRenamed("a", "b"), "b", "left_semi").select(F.lit(1)).limit(1).count()
        if not state and not nodes.where("edges > 1").limit(1).count():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "components")
