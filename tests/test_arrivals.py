"""Text records converted to types, and batches appended to the clean table. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixspark.operators import manifest, text_records
from mixspark.operators.ingest import clean_trials, read_clean
from mixspark.plans.common import table
from mixspark.session import scratch_path

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("value", T.DoubleType()), T.StructField("at", T.TimestampType()), T.StructField("note", T.StringType()),
])


def convert(spark, rows):
    records = spark.createDataFrame(rows, "note string, at string, value string, id string")
    good, bad = text_records.import_records(records, SCHEMA, scratch_path(spark, "test-text"))
    return good.collect(), {tuple(f for x in r["failures"] for f in x) for r in bad.collect()}


@pytest.mark.parametrize("text, value", [
    ("1.5", 1.5), (" 2\t", 2.0), ("-.5e-3", -0.0005), ("1.", 1.0), ("Infinity", math.inf), ("-Infinity", -math.inf), ("0.1234567890123456", 0.1234567890123456), (None, None),
])
def test_numbers_that_convert(spark, text, value):
    ((row,), bad) = convert(spark, [(" É ", "2025-01-02 03:04:05.000006", text, " 9007199254740993 ")])
    assert row["value"] == value and row["id"] == 9007199254740993 and row["note"] == " É " and not bad


def test_records_that_do_not_convert_keep_column_and_text(spark):
    good, bad = convert(spark, [
        ("a", None, "n/a", "1"), ("b", None, "1.5d", "2"), ("c", None, "", "3"), ("d", None, "1", "4.0"), ("e", None, "1", "99999999999999999999"),
        ("f", "2025-13-01 00:00:00", "1", "6"), ("g", "yesterday", "0x1p3", "7"), ("", None, "NaN", "8"), ("", None, "NaN", "8"),
    ])
    assert [(r["id"], r["note"]) for r in good] == [(8, "")] and math.isnan(good[0]["value"])
    assert bad == {
        ("value", "n/a"), ("value", "1.5d"), ("value", ""), ("id", "4.0"), ("id", "99999999999999999999"), ("at", "2025-13-01 00:00:00"),
        ("value", "0x1p3", "at", "yesterday"),
    }


def test_times_are_in_utc_whatever_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        good, _ = convert(spark, [("", "2025-01-01T00:00:00", "1", "1"), ("", "2025-01-01 02:00:00+02:00", "1", "1")])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["at"].astimezone(dt.timezone.utc) for r in good] == [dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)]


def test_missing_and_extra_columns_are_named(spark):
    with pytest.raises(ValueError, match=r"missing columns: \['at', 'note', 'value'\]; extra columns: \['other'\]"):
        text_records.convert_records(spark.createDataFrame([("1", "2")], "id string, other string"), SCHEMA)


# ----------------------------------------------------------------- appending


@pytest.fixture
def arrival(spark, small_dir):
    """The clean table without batch 7, the raw rows of batch 7, the calendar, and where to write."""
    raw, log = table(spark, small_dir, "trials"), table(spark, small_dir, "batch_log")
    path = scratch_path(spark, "test-append")
    clean_trials(raw.where("batch_id <> 7"), log).write.partitionBy("batch_id").parquet(f"{path}/clean")
    return raw.where("batch_id = 7"), log, path


def append(spark, rows, log, path):
    return manifest.append_batch(read_clean(spark, f"{path}/clean"), rows, log, 7, f"{path}/clean", f"{path}/quarantine")


def test_append_gives_the_next_id_and_quarantines(spark, arrival):
    rows, log, path = arrival
    rows = rows.checkpoint()
    spoiled = rows.limit(1).withColumn("trial_id", F.col("trial_id") + 10**9).withColumn("x1", F.lit(5.0))
    before = read_clean(spark, f"{path}/clean").agg({"batch_id": "max"}).first()[0]
    added = append(spark, rows.unionByName(spoiled), log, path)
    want = {r["trial_id"] for r in clean_trials(rows, log).collect()}
    assert {r["trial_id"] for r in added.collect()} == want and {r["batch_id"] for r in added.collect()} == {before + 1}
    assert read_clean(spark, f"{path}/clean").where(f"batch_id = {before + 1}").count() == len(want)
    quarantined = spark.read.parquet(f"{path}/quarantine")
    checks = {(f["column_name"], f["check"]) for r in quarantined.where("trial_id >= 1000000000").collect() for f in r["failures"]}
    assert {("x1", "range"), ("x1+x2+x3", "sum_to_one")} <= checks
    sizes = read_clean(spark, f"{path}/clean").count(), quarantined.count()
    assert append(spark, rows.unionByName(spoiled), log, path).count() == 0
    assert (read_clean(spark, f"{path}/clean").count(), spark.read.parquet(f"{path}/quarantine").count()) == sizes


@pytest.mark.parametrize("column, value, message", [
    ("families", ["esters", "polymers"], "unknown families.*polymers"),
    ("families", ["Esters"], "unknown families.*Esters"),
    ("protocol", "v3", "unknown protocol: v3"),
    ("y", float("nan"), "empty batch"),
])
def test_refusals_append_nothing(spark, arrival, column, value, message):
    rows, log, path = arrival
    size = read_clean(spark, f"{path}/clean").count()
    if column in log.columns:
        log = log.withColumn(column, F.lit(value))
    else:
        rows = rows.withColumn(column, F.lit(value))
    with pytest.raises(ValueError, match=message):
        append(spark, rows, log, path)
    assert read_clean(spark, f"{path}/clean").count() == size


def test_a_calendar_without_protocol_and_an_empty_table(spark, arrival):
    rows, log, _ = arrival
    quiet = log.selectExpr("batch_id", "families", "cast(null as string) as protocol")
    empty = clean_trials(rows, log).limit(0)
    assert {r["batch_id"] for r in manifest.append_batch(empty, rows, quiet, 7).collect()} == {0}
