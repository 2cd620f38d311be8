"""A small warehouse worked out by hand: every expected value below is written down, not computed."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stratus.feeds import FORECAST
from stratus.functions.casts import to_double
from stratus.sinks.store import TableStore
from stratus.sources.tables import BRONZE_SCHEMAS, LANDED_SCHEMA, LOCATIONS_SCHEMA

T1, T2 = "2024-01-09T10:00:00.000001+00:00", "2024-01-09T11:00:00.000001+00:00"
FORECASTS = [
    ("2024-01-06T00:00", "1.0", "9.0", "5.0", "70", "alpha", T1),
    ("2024-01-06T00:00", "2.0", None, "10.0", "80", "alpha", T2),
    ("2024-01-06T01:00", "4.0", "0.5", "20.0", "81", "alpha", T1),
    ("2024-01-08T00:00", "-3.0", None, "8.0", "90", "alpha", T1),
    ("2024-01-06T23:00", "10.0", "1.5", "12.0", "60", "beta", T1),
]
AIR = [
    ("2024-01-06T00:00", "99.0", "99.0", "99.0", "99.0", "alpha", T1),
    ("2024-01-06T00:00", "10.0", "4.0", "50.0", "20.0", "alpha", T2),
    ("2024-01-06T01:00", "20.0", "6.0", None, "30.0", "alpha", T1),
    ("2024-01-07T00:00", "7.0", "3.0", "40.0", "9.0", "beta", T1),
]
ARCHIVED = [
    ("2024-01-06", "5.0", "-1.0", "0.7", "25.0", "alpha", T1),
    ("2024-01-06", "6.0", "0.0", "0.9", "26.0", "alpha", T2),
    ("2023-12-31", "9.0", "2.0", "0.0", "14.0", "beta", T1),
]
DAY = dt.date(2024, 1, 6)
NONE = [None] * 4
FACT = [
    ("alpha", DAY, 3.0, 80.5, 15.0, 0.5, 15.0, 5.0, 50.0, 25.0, 5.0, -1.0, 0.7, 25.0, "dee300842ede4bbfdda269323473bbb1"),
    ("alpha", dt.date(2024, 1, 8), -3.0, 90.0, 8.0, None, *NONE, *NONE, "68f018c10586422e6bdfc0ac60ef87d0"),
    ("beta", DAY, 10.0, 60.0, 12.0, 1.5, *NONE, *NONE, "f79dc4c7e2d1fd405dd60b0ad15fd4fa"),
]


@pytest.fixture()
def store(spark, scratch_dir):
    return TableStore(spark, os.path.join(scratch_dir, "warehouse"))


def bronze(spark, forecasts=FORECASTS):
    rows = {"raw_forecast": forecasts, "raw_air_quality": AIR, "raw_historical": ARCHIVED}
    return {name: spark.createDataFrame(values, BRONZE_SCHEMAS[name]) for name, values in rows.items()}


def locations(spark):
    rows = [(name, name.title(), "52.4", "4.9", "NL", "Europe/Amsterdam") for name in ("alpha", "beta")]
    return spark.createDataFrame(rows, LOCATIONS_SCHEMA)


def test_an_upsert_cut_off_before_its_log_entry_changes_nothing(spark, store, monkeypatch):
    rows = spark.createDataFrame([("a", 1, DAY), ("b", 1, dt.date(2024, 1, 7))], "k string, v int, d date")
    newer = spark.createDataFrame([("a", 2, DAY), ("c", 2, DAY)], rows.schema)
    store.replace(rows, "t", F.col("d"))
    entries = store._log("t")
    with monkeypatch.context() as cut:
        # The log cannot be written: its place is asked for only then, as its entries are at hand.
        cut.setattr(store, "_log", lambda name: entries)
        cut.setattr(store, "_log_path", lambda name: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.upsert(newer, "t", ["k"], F.col("d"))
    assert sorted((r.k, r.v) for r in store.read("t").collect()) == [("a", 1), ("b", 1)]
    for _ in range(2):
        store.upsert(newer, "t", ["k"], F.col("d"))
        assert sorted((r.k, r.v) for r in store.read("t").collect()) == [("a", 2), ("b", 1), ("c", 2)]


def test_a_day_is_one_file_however_many_tasks_write_it(spark, store):
    rows = spark.range(0, 3000, 1, 16).select("id", F.date_add(F.lit(DAY), (F.col("id") % 3).cast("int")).alias("d"))
    assert len(store.replace(rows, "t", F.col("d")).inputFiles()) == 3


def test_a_table_is_read_in_one_scan_however_often_it_was_written(spark, store):
    day = lambda n: spark.createDataFrame([(f"k{n % 6}", n)], "k string, v int").withColumn("d", F.lit(DAY + dt.timedelta(n % 6)))
    for n in range(12):
        rows = store.upsert(day(n), "t", ["k"], F.col("d"))
    assert sorted((r.k, r.v) for r in rows.collect()) == [(f"k{n}", n + 6) for n in range(6)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and len(rows.inputFiles()) == 6
    # Only the newest entry is opened: the others may be unreadable.
    for entry in range(1, 12):
        for name in os.listdir(folder := f"{store.path('t')}.log/entry={entry}"):
            if name.endswith(".parquet"):
                open(f"{folder}/{name}", "wb").close()
    assert store.read("t").count() == 6
    days = spark.createDataFrame([(DAY,)], "reading_day date")
    assert [r.k for r in store.read("t", days).collect()] == ["k0"]
    assert store.replace_days(rows.limit(0), "t", F.col("d"), days).count() == 5
    assert store.replace(rows.limit(0), "t", F.col("d")).count() == 0


def test_a_rewritten_table_takes_further_runs(spark, store):
    numbers = lambda *n: spark.createDataFrame([(i,) for i in n], "n int")
    read = lambda: sorted(r.n for r in store.read("t").collect())
    for n in range(3):
        store.append(numbers(n, n), "t")
    store.rewrite(store.read("t").distinct(), "t")
    assert read() == [0, 1, 2] and len(store.read("t").inputFiles()) == 1
    store.append(numbers(7), "t", "again")
    store.append(numbers(8), "t", "again")
    assert read() == [0, 1, 2, 8]
    store.rewrite(store.read("t").limit(0), "t")
    assert read() == []
    with pytest.raises(ValueError, match="appended"):
        store.replace(numbers(1), "v")
        store.append(numbers(1), "v")


def document(number="12.30"):
    # Made-up documents: numbers in all the spellings that JSON allows.
    hourly = {"time": ["2024-01-06T00:00"], "temperature_2m": ["#"], "precipitation": [None], "windspeed_10m": ["#"]}
    return json.dumps({"note": 'a "7" NaN b', "hourly": hourly | {"relativehumidity_2m": ["#"]}}).replace('"#"', number)


def landed(spark, payloads, start=0):
    rows = [(start + i, "forecast", "alpha", T1, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_append_matches_columns_by_name(spark, store):
    columns = FORECAST.bronze_columns
    batch = spark.createDataFrame([("alpha", 7)], "location_id string, precipitation int")
    store.append_by_name(batch, "raw_forecast", columns)
    row = store.read("raw_forecast").first()
    assert (row.location_id, row.precipitation, row.ingested_at) == ("alpha", "7", None)
    with pytest.raises(ValueError, match="extra"):
        store.append_by_name(batch.withColumn("extra", F.lit(1)), "raw_forecast", columns)
    assert store.read("raw_forecast").count() == 1


@pytest.mark.parametrize("text", [" 1.0d", "NaN", "1.0 ", "Infinity", "n/a", "1.0\n", "0x1p3", "1e", "."])
def test_text_that_is_no_number_fails(spark, text):
    frame = spark.createDataFrame([(text,)], "x string")
    with pytest.raises(Exception, match="cannot read"):
        frame.select(to_double("x")).collect()

