"""The trip record: field order on the wire, Spark types, and column groups."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of a trip line, in wire order, with their Spark types.
TRIP_FIELDS: list[tuple[str, str]] = [
    ("vendorid", "int"),
    ("tpep_pickup_datetime", "string"),
    ("tpep_dropoff_datetime", "string"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("ratecodeid", "int"),
    ("store_and_fwd_flag", "string"),
    ("pulocationid", "int"),
    ("dolocationid", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]
FIELD_COUNT = len(TRIP_FIELDS)

# 0-based positions of the integer and floating-point fields.
INT_POSITIONS = [i for i, (_, t) in enumerate(TRIP_FIELDS) if t == "int"]
DOUBLE_POSITIONS = [i for i, (_, t) in enumerate(TRIP_FIELDS) if t == "double"]
PICKUP_POSITION = TRIP_COLUMNS.index("tpep_pickup_datetime")

# The header line names the fields; its fifth field identifies it.
HEADER_MARKER_POSITION = 4
HEADER_MARKER = "trip_distance"

_SPARK_TYPES = {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}

TRIP_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in TRIP_FIELDS])

# Columns of a captured topic record, as Spark's Kafka source returns them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

RECORD_KEY = ["topic", "partition", "offset"]
LINE_KEY = RECORD_KEY + ["line_no"]
