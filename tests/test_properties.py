"""Properties checked against plain-Python brute force on generated input."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cubeflow.functions.text import comma_fields, csv_fields
from cubeflow.functions.validation import reject_reason
from cubeflow.operators import cubes
from cubeflow.presets import PAYMENT_CUBE, PICKUP_TS
from tests.test_parsing import BASE

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

# Lines built from field-like pieces, commas, quotes and spaces (made up for the test).
pieces = st.sampled_from(["", " ", "a", "1", "-2", '"', '""', '"x,y"', ",", ",,", "1.5", "N", "\r"])
lines = st.lists(st.lists(pieces, max_size=8).map("".join), min_size=20, max_size=60)


def java_split(line: str) -> list[str]:
    """String.split(",") semantics: trailing empty fields removed."""
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def csv_reference(line: str) -> list[str]:
    """Quote-aware split: a field is a quoted run ending at a comma or the end,
    else the text up to the next comma."""
    out, i = [], 0
    while True:
        m = re.match(r'"((?:[^"]|"")*)"(?=,|$)', line[i:])
        if m:
            out.append(m.group(1).replace('""', '"'))
            i += m.end()
        else:
            j = line.find(",", i)
            out.append(line[i:] if j < 0 else line[i:j])
            i = len(line) if j < 0 else j
        if i >= len(line):
            break
        i += 1
        if i == len(line):
            out.append("")
            break
    while out and out[-1] == "":
        out.pop()
    return out


@SETTINGS
@given(lines)
def test_comma_split_matches_java_semantics(spark, batch):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(batch)], "i int, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", comma_fields("line").alias("f")).collect()}
    for i, x in enumerate(batch):
        assert got[i] == java_split(x), x


@SETTINGS
@given(lines)
def test_csv_split_matches_reference(spark, batch):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(batch)], "i int, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", csv_fields("line").alias("f")).collect()}
    for i, x in enumerate(batch):
        assert got[i] == csv_reference(x), x


INT_POS = [0, 3, 5, 7, 8, 9]
DOUBLE_POS = [4, 10, 11, 12, 13, 14, 15, 16]
numbers = st.sampled_from(
    ["1", " 2", "+3", "-0", "007", "2147483647", "2147483648", "-2147483649", "1.0", "", "x", ".5", "5.", "1e3",
     "1E-2", "-.25", "NaN", "Infinity", "1e16", "9999999999999999", "1e400", "0x10", "1,5", "2\r", "1.5\r", "3\n"]
)


def python_reason(fields: list[str]) -> str | None:
    if len(fields) != 17:
        return "field_count"
    for i in INT_POS:
        t = fields[i].strip(" ")
        if not re.fullmatch(r"[+-]?[0-9]+", t) or not -(2**31) <= int(t) < 2**31:
            return "bad_number"
    for i in DOUBLE_POS:
        t = fields[i].strip(" ")
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            return "bad_number"
        v = float(t)
        if not abs(v) < 1e16:
            return "bad_number"
    try:
        dt.datetime.strptime(fields[1].strip(" ").replace("T", " ")[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad_timestamp"
    return None


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(INT_POS + DOUBLE_POS), numbers), min_size=30, max_size=60))
def test_reason_matches_python_reference(spark, mutations):
    rows = []
    for i, (pos, value) in enumerate(mutations):
        f = BASE.split(",")
        f[pos] = value
        rows.append((i, f))
    df = spark.createDataFrame(rows, "i int, f array<string>")
    got = {r["i"]: r["reason"] for r in df.select("i", reject_reason(F.col("f")).alias("reason")).collect()}
    for i, f in rows:
        if "," in f[DOUBLE_POS[0]] or any("," in x for x in f):
            continue
        assert got[i] == python_reason(f), f


@SETTINGS
@given(st.integers(min_value=1, max_value=7), st.integers(min_value=0, max_value=10_000))
def test_merge_laws_under_any_batching(spark, sf001, n_batches, seed):
    from cubeflow.plans.archive import read_archive, valid_pickup_rows

    rows = valid_pickup_rows(
        read_archive(spark, sf001), ["payment_type", "ratecodeid", "total_amount", "passenger_count"]
    ).withColumn("batch_id", F.pmod(F.xxhash64("arrival_seq", F.lit(seed)), F.lit(n_batches)))
    spec = PAYMENT_CUBE
    per_batch = cubes.partials(rows, spec, "batch_id")
    # Accumulate: merging per-batch partials equals one aggregate over all rows.
    merged = cubes.finalize(cubes.merge_partials(per_batch, spec, "accumulate"), spec)
    whole = cubes.finalize(cubes.partials(rows, spec), spec)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    # Replace: each cell equals the aggregate of its last batch's rows only.
    last = rows.groupBy(PICKUP_TS, "payment_type", "ratecodeid").agg(F.max("batch_id").alias("lb"))
    only_last = rows.join(last, [PICKUP_TS, "payment_type", "ratecodeid"]).where(F.col("batch_id") == F.col("lb"))
    brute = cubes.finalize(cubes.partials(only_last, spec), spec)
    replaced = cubes.finalize(cubes.merge_partials(per_batch, spec, "replace"), spec)
    assert replaced.exceptAll(brute).count() == 0 and brute.exceptAll(replaced).count() == 0
