"""Compaction, quarantine, withdrawal and history: what must hold of the stored tables afterwards."""

import datetime as dt
import os

import pytest

from stratus import queries
from stratus.feeds import AIR_QUALITY, ARCHIVE, FEEDS, FORECAST
from stratus.operators.history import known_at, version_history
from stratus.plans import compaction, refresh, silver
from stratus.sinks.store import TableStore
from stratus.sources.tables import BRONZE_SCHEMAS, LOCATIONS_SCHEMA, read_bronze, read_locations
from tests.compare import assert_same_rows, rows_of_spark

AS_OF = "2026-07-01"
T1, T2, T3 = (f"2024-01-09T1{n}:00:00.000001+00:00" for n in range(3))


@pytest.fixture()
def store(spark, scratch_dir):
    return TableStore(spark, os.path.join(scratch_dir, "warehouse"))


def with_bronze(spark, store, folder):
    for feed in FEEDS:
        store.append(read_bronze(spark, folder, feed), feed.bronze)
    return read_locations(spark, folder)


def silver_of(bronze):
    return {f.silver: rows_of_spark(silver.current_readings(bronze(f), f)) for f in FEEDS}


def test_compacted_bronze_gives_the_same_silver(spark, store, odd_dir):
    with_bronze(spark, store, odd_dir)
    before = silver_of(lambda f: read_bronze(spark, odd_dir, f))
    keep_from = "2026-06-01T00:00:00Z"
    first = {r.table_name: r for r in compaction.compact_bronze(store, keep_from).collect()}
    assert sum(r.repeats_dropped for r in first.values()) and sum(r.superseded_dropped for r in first.values())
    after = silver_of(lambda f: store.read(f.bronze))
    for name, rows in before.items():
        assert_same_rows(after[name], rows)
    for feed in FEEDS:
        assert store.read(feed.bronze).columns == list(feed.bronze_columns)
        assert store.read(feed.bronze).count() == first[feed.bronze].rows_after
    again = compaction.compact_bronze(store, keep_from).collect()
    assert [tuple(r)[1:] for r in again] == [(first[r.table_name].rows_after, 0, 0, first[r.table_name].rows_after) for r in again]


def test_even_parts_are_rewritten_without_a_shuffle(spark, store):
    rows = spark.range(0, 1000, 1, 5).selectExpr("CAST(id AS string) AS reading")
    store.append(rows, "readings")
    stored = store.rewrite(store.read("readings"), "readings", files=2)
    assert 1 <= len(stored.inputFiles()) <= 2
    assert_same_rows(rows_of_spark(stored), rows_of_spark(rows))


def test_compaction_moves_rows_only_to_compare_them(spark, store, odd_dir, monkeypatch):
    with_bronze(spark, store, odd_dir)
    given, write = [], TableStore.rewrite
    monkeypatch.setattr(TableStore, "rewrite", lambda self, df, name, *files: given.append(files) or write(self, df, name, *files))
    compaction.compact_bronze(store, "2026-06-01T00:00:00Z")
    assert given == [(1,)] * len(FEEDS)


def test_compaction_of_rows_without_an_instant(spark, store):
    row = ("2026-01-01", "5.0", "1.0", "0.7", "25.0", "a", None)
    store.append(spark.createDataFrame([row, row], BRONZE_SCHEMAS[ARCHIVE.bronze]), ARCHIVE.bronze)
    report = compaction.compact_bronze(store, "2026-06-01T00:00:00Z", (ARCHIVE,)).first()
    assert tuple(report) == (ARCHIVE.bronze, 2, 1, 1, 0)
    assert store.read(ARCHIVE.bronze).count() == 0


def hand_worked_bronze(spark):
    """Rows at the checks' bounds and just beyond them, made up for the tests below."""
    forecasts = [("2024-01-06T00:00", t, "0.1", "5.0", "70", site, T1) for site, t in (("low", "-70"), ("high", "60"), ("null", None))]
    forecasts += [("2024-01-06T01:00", t, "0.1", "5.0", "70", site, T2) for site, t in (("low", "-70.1"), ("high", "60.1"))]
    # The older version of this hour was fine, but does not come back.
    forecasts += [("2024-01-07T00:00", "1.0", "0.1", "5.0", "70", "low", T1), ("2024-01-07T00:00", "99", "0.1", "5.0", "70", "low", T2)]
    forecasts += [("2024-01-06T00:00", "1.0", "0.1", "5.0", "70", "Low", T1)]
    air = [(f"2024-01-06T0{n}:00", a, b, "1.0", "2.0", "low", T1) for n, (a, b) in enumerate([("0", "500"), ("500.5", "-1"), (None, "-0.1")])]
    archive = [("2024-01-06", "5.0", "-100", "0.7", "25.0", "low", T1), ("2024-01-06", "5.0", "-100.5", "0.7", "25.0", "high", T1)]
    rows = {"raw_forecast": forecasts, "raw_air_quality": air, "raw_historical": archive}
    locations = [(name, name, "52.4", "4.9", "NL", "UTC") for name in ("low", "high", "null", "null")]
    bronze = {name: spark.createDataFrame(values, BRONZE_SCHEMAS[name]) for name, values in rows.items()}
    return bronze, spark.createDataFrame(locations, LOCATIONS_SCHEMA)


def test_rows_that_fail_a_check_are_set_aside_with_its_name(spark, store):
    bronze, locations = hand_worked_bronze(spark)
    fact = refresh.quarantined_refresh(spark, bronze, locations, store, AS_OF)
    day = dt.date(2024, 1, 6)
    found = sorted((r.location_id, r.date_day, r.average_temperature, r.average_pm10, r.average_pm2_5, r.temperature_2m_min) for r in fact.collect())
    nothing = ("null", day, None, None, None, None)
    assert found == [("high", day, 60.0, None, None, None), ("low", day, -70.0, 0.0, 500.0, -100.0), nothing, nothing]
    aside = lambda feed, time: {
        (r.location_id, str(r[time])[5:13]): r.failed_checks for r in store.read(refresh.quarantine_of(feed)).collect()
    }
    assert aside(FORECAST, "forecast_time") == {
        ("low", "01-06 01"): ["temperature_2m:between"],
        ("high", "01-06 01"): ["temperature_2m:between"],
        ("low", "01-07 00"): ["temperature_2m:between"],
        ("Low", "01-06 00"): ["location_id:relationships"],
    }
    assert aside(AIR_QUALITY, "measured_at") == {
        ("low", "01-06 01"): ["pm10:between", "pm2_5:between", "pm2_5:non_negative"],
        ("low", "01-06 02"): ["pm2_5:between", "pm2_5:non_negative"],
    }
    assert aside(ARCHIVE, "date_day") == {("high", "01-06"): ["temperature_2m_min:extreme_cold"]}


@pytest.mark.parametrize("instant", ["2026-01-15T06:00:00Z", "2026-03-01T00:00:00Z", "2027-01-01T00:00:00Z"])
def test_history_gives_what_a_refresh_then_would_have_stored(spark, small_dir, instant):
    bronze = read_bronze(spark, small_dir, FORECAST)
    columns = [c for c in FORECAST.typed_columns if c != "ingested_at"]
    known = known_at(version_history(bronze, FORECAST), instant).select(*columns)
    then = bronze.where(f"CAST(ingested_at AS timestamp) <= '{instant}'")
    assert_same_rows(rows_of_spark(known), rows_of_spark(silver.current_readings(then, FORECAST).select(*columns)))


def test_history_joins_equal_versions_and_ignores_order_and_repeats(spark):
    version = lambda temperature, at: ("2024-01-06T00:00", temperature, "0.0", None, "81.0", "alpha", at)
    rows = [version("2.0", T3), version("1.0", T2), version("1.00", T1), version("0.5", T2), version("2.0", T3), version(None, T2)]
    found = version_history(spark.createDataFrame(rows, BRONZE_SCHEMAS["raw_forecast"]), FORECAST).collect()
    spans = sorted((r.valid_from.hour, r.valid_to and r.valid_to.hour, r.versions, r.temperature_2m) for r in found)
    offset = spans[0][0] - 10
    assert [(a - offset, b and b - offset, n, t) for a, b, n, t in spans] == [(10, 12, 2, 1.0), (12, None, 1, 2.0)]
