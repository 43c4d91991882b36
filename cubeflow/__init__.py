"""cubeflow: streaming pre-aggregation of delimited trip records on Spark.

Records arrive as topic messages or as CSV files dropped in a landing folder.
Each micro-batch is validated and typed, the raw rows are archived as Parquet,
rejected lines are quarantined, and configurable OLAP cubes are kept up to date
so that common metrics come from small keyed tables instead of a full scan.

Every transformation is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code runs on a static table (backfills,
audits, tests) and inside a Structured Streaming ``foreachBatch``.
"""

__all__ = ["schema"]
