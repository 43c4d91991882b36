"""Splitting and validation of feed and landing lines, case by case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cubeflow.functions.text import csv_split, payload_lines
from cubeflow.functions.timeparse import parse_instant
from cubeflow.operators.records import classify_lines, explode_lines

BASE = "1,2016-01-01 00:00:01,2016-01-01 00:10:00,1,2.0,1,N,100,200,1,8.0,0.5,0.5,0.7,0,0.3,10.0"
HEADER = (
    "vendorid,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,ratecodeid,"
    "store_and_fwd_flag,pulocationid,dolocationid,payment_type,fare_amount,extra,mta_tax,tip_amount,"
    "tolls_amount,improvement_surcharge,total_amount"
)


def with_field(i: int, value: str) -> str:
    f = BASE.split(",")
    f[i] = value
    return ",".join(f)


CASES = [
    ("valid", BASE, "data", None),
    ("header", HEADER, "header", None),
    ("misspelled header", HEADER.replace("trip_distance", "Trip_Distance"), "data", "bad_number"),
    ("blank", "", "blank", None),
    ("trailing commas", BASE + ",,", "data", None),
    ("empty flag", with_field(6, ""), "data", None),
    ("negative amount", with_field(16, "-10.0"), "data", None),
    ("leading dot", with_field(4, ".5"), "data", None),
    ("exponent", with_field(4, "1e2"), "data", None),
    ("space joined", BASE.replace(",", " "), "data", "field_count"),
    ("16 fields", ",".join(BASE.split(",")[:16]), "data", "field_count"),
    ("18 fields", BASE + ",9", "data", "field_count"),
    ("empty total", with_field(16, ""), "data", "field_count"),
    ("quoted comma", with_field(6, '"N, resent"'), "data", "field_count"),
    ("empty int", with_field(3, ""), "data", "bad_number"),
    ("decimal int", with_field(3, "1.0"), "data", "bad_number"),
    ("int overflow", with_field(3, "2147483648"), "data", "bad_number"),
    ("int min", with_field(3, "-2147483648"), "data", None),
    ("int leading space", with_field(3, " 2"), "data", None),
    ("NaN", with_field(16, "NaN"), "data", "bad_number"),
    ("Infinity", with_field(16, "Infinity"), "data", "bad_number"),
    ("huge", with_field(16, "1e30"), "data", "bad_number"),
    ("1e16", with_field(16, "1e16"), "data", "bad_number"),
    ("T separator", with_field(1, "2016-01-01T00:00:01"), "data", None),
    ("zero fraction", with_field(1, "2016-01-01 00:00:01.000"), "data", None),
    ("N/A time", with_field(1, "N/A"), "data", "bad_timestamp"),
    ("empty time", with_field(1, ""), "data", "bad_timestamp"),
    ("impossible time", with_field(1, "2025-02-30 25:61:00"), "data", "bad_timestamp"),
    ("zero date", with_field(1, "0000-00-00 00:00:00"), "data", "bad_timestamp"),
    ("other format", with_field(1, "03/07/2025 08:15:00"), "data", "bad_timestamp"),
    ("second 60", with_field(1, "2016-01-01 00:00:60"), "data", "bad_timestamp"),
    ("bad dropoff is not checked", with_field(2, "garbage"), "data", None),
    ("bad number before bad time", with_field(3, "x").replace("2016-01-01 00:00:01", "N/A"), "data", "bad_number"),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([(i, c[1]) for i, c in enumerate(CASES)], "id int, line string")
    return {r["id"]: r for r in classify_lines(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_line_cases(classified, i):
    _, _, kind, reason = CASES[i]
    row = classified[i]
    assert row["kind"] == kind
    assert row["reason"] == reason


def test_typed_values_keep_strings_and_trim_numbers(classified):
    spaced = classified[[c[0] for c in CASES].index("int leading space")]
    assert spaced["passenger_count"] == 2
    empty_flag = classified[[c[0] for c in CASES].index("empty flag")]
    assert empty_flag["store_and_fwd_flag"] == ""
    dot = classified[[c[0] for c in CASES].index("leading dot")]
    assert dot["trip_distance"] == 0.5


def test_spellings_of_one_instant_agree(spark):
    df = spark.createDataFrame(
        [("2016-01-01 00:00:01",), ("2016-01-01T00:00:01",), (" 2016-01-01 00:00:01.000 ",)], "s string"
    )
    got = {r[0] for r in df.select(F.unix_micros(parse_instant("s"))).collect()}
    assert got == {int(dt.datetime(2016, 1, 1, 0, 0, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)}


def test_instants_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("2025-03-09 02:30:00",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        a = df.select(F.unix_micros(parse_instant("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    b = df.select(F.unix_micros(parse_instant("s"))).first()[0]
    assert a == b == int(dt.datetime(2025, 3, 9, 2, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_payload_splitting(spark):
    payloads = [
        (0, b"a\nb\n"),  # trailing newline vanishes
        (1, b"a\r\nb\r\n"),  # CRLF: one trailing CR removed per line
        (2, b"a\n\nb"),  # blank line kept as a line
        (3, b""),  # empty payload: no line
        (4, None),  # null payload: no line
        (5, b"\n\n"),  # only empty lines: no line
        (6, b"a\n\r\n"),  # a lone CR is a blank line once removed
    ]
    df = spark.createDataFrame(
        [(i, "t", 0, i, None, v) for i, v in payloads],
        "id int, topic string, partition int, offset long, timestamp timestamp, value binary",
    )
    got = {}
    for r in explode_lines(df.drop("id")).collect():
        got.setdefault(r["offset"], []).append((r["line_no"], r["line"]))
    assert got[0] == [(0, "a"), (1, "b")]
    assert got[1] == [(0, "a"), (1, "b")]
    assert got[2] == [(0, "a"), (1, ""), (2, "b")]
    assert 3 not in got and 4 not in got and 5 not in got
    assert got[6] == [(0, "a"), (1, "")]
    assert df.select(F.size(payload_lines("value"))).where(F.col("id") == 3).count() == 1


def test_csv_split_honours_quotes(spark):
    rows = [
        ('a,"N, resent",c',),
        ('"say ""hi""",b',),
        (",a,",),
        ('"a"b",c',),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "line string").select(csv_split("line")).collect()]
    assert got[0][:3] == ["a", "N, resent", "c"]
    assert got[1][:2] == ['say "hi"', "b"]
    assert got[2][:3] == ["", "a", ""]
    assert got[3][:2] == ['"a"b"', "c"]
