"""All jobs by name: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cubeflow.plans import archive, config, demand, events, feed, full_run, history, maintenance, refresh, routing, selection, sketches, stream, trips, withdrawal

Job = Callable[[SparkSession, str], DataFrame]
