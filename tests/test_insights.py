"""Weather reports against plain Python versions, on the stored tables and on made-up rows."""

import datetime as dt
import os
from collections import defaultdict
from statistics import fmean, stdev

import pytest

from stratus import queries
from stratus.plans import insights

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def good(value):
    return value if value is not None and -70 <= value <= 60 else None


def spells_by_hand(rows, limit):
    above = defaultdict(dict)
    for r in rows:
        if r.pm2_5 is not None and r.pm2_5 > limit:
            above[r.location_id][r.measured_at] = r.pm2_5
    for site, values in above.items():
        for start in sorted(t for t in values if t - HOUR not in values):
            times = [start]
            while times[-1] + HOUR in values:
                times.append(times[-1] + HOUR)
            spell = [values[t] for t in times]
            peak = max(spell)
            yield site, start, times[-1], len(times), pytest.approx(fmean(spell)), peak, times[spell.index(peak)]


def test_bad_air_spells(spark, folder):
    rows = queries._silver(spark, folder, queries.AIR_QUALITY).collect()
    got = sorted(map(tuple, queries.bad_air_spells(spark, folder).collect()), key=lambda r: r[:2])
    assert got and got == sorted(spells_by_hand(rows, queries.PM2_5_LIMIT), key=lambda r: r[:2])


def test_a_spell_goes_on_over_whole_months(spark):
    start = dt.datetime(2026, 1, 31, 20)
    rows = [("a", start + i * HOUR, 20.0 + (i in (7, 700))) for i in range(24 * 40)] + [("a", start - 2 * HOUR, 16.0)]
    air = spark.createDataFrame(rows, "location_id string, measured_at timestamp_ntz, pm2_5 double")
    first, whole = sorted(insights.bad_air_spells(air, 15).collect(), key=lambda r: r.start_time)
    assert (first.hours, whole.hours, whole.start_time) == (1, 960, start)
    assert (whole.peak_pm2_5, whole.peak_time) == (21.0, start + 7 * HOUR)
    assert insights.bad_air_spells(air.limit(0), 15).count() == 0


def years_back(day, years):
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def departures_by_hand(forecast, archive):
    highest, known = {}, {(r.location_id, r.date_day): good(r.temperature_2m_max) for r in archive}
    for r in forecast:
        if good(r.temperature_2m) is not None:
            key = r.location_id, r.forecast_time.date()
            highest[key] = max(highest.get(key, -99), r.temperature_2m)
    for (site, day), top in highest.items():
        near = [years_back(day, y) + o * DAY for y in range(1, 12) for o in range(-7, 8)]
        normal = [v for d in near if (v := known.get((site, d))) is not None]
        mean = fmean(normal) if normal else None
        yield (site, day), (
            top,
            len(normal),
            mean,
            stdev(normal) if len(normal) > 1 else None,
            top - mean if normal else None,
            fmean(v > top for v in normal) if normal else None,
        )


def check_departures(got, forecast, archive):
    expected = dict(departures_by_hand(forecast, archive))
    assert len(got) == len(expected) > 0
    for r in got:
        for value, wanted in zip(r[2:], expected[r[:2]], strict=True):
            assert value == (wanted if wanted is None else pytest.approx(wanted, abs=1e-8))


def test_climate_departures(spark, folder):
    forecast, archive = (queries._silver(spark, folder, f).collect() for f in (queries.FORECAST, queries.ARCHIVE))
    check_departures(queries.climate_departures(spark, folder).collect(), forecast, archive)


def test_normals_around_a_leap_day(spark):
    days = [dt.date(2022, 1, 1) + i * DAY for i in range(900)]
    archive = spark.createDataFrame(
        [("a", d, float(i % 37)) for i, d in enumerate(days)], "location_id string, date_day date, temperature_2m_max double"
    )
    times = [dt.datetime(2024, 2, 26) + i * DAY for i in range(6)] + [dt.datetime(2025, 1, 3), dt.datetime(2000, 1, 1)]
    forecast = spark.createDataFrame(
        [("a", t, 12.0) for t in times], "location_id string, forecast_time timestamp_ntz, temperature_2m double"
    )
    check_departures(insights.climate_departures(forecast, archive).collect(), forecast.collect(), archive.collect())


def test_forecast_accuracy(spark, folder):
    runs = defaultdict(lambda: defaultdict(lambda: ([], [])))
    for r in queries.typed_forecast(spark, folder).collect():
        temperatures, rain = runs[r.location_id, r.ingested_at][r.forecast_time]
        temperatures += [good(r.temperature_2m)] if good(r.temperature_2m) is not None else []
        rain += [r.precipitation] if r.precipitation is not None else []
    actual = {(r.location_id, r.date_day): r for r in queries._silver(spark, folder, queries.ARCHIVE).collect()}
    errors = defaultdict(lambda: ([], [], []))
    for (site, _), hours in runs.items():
        first, days = min(hours).date(), defaultdict(lambda: ([], []))
        for time, values in hours.items():
            for found, value in zip(days[time.date()], values):
                found += [max(value)] if value else []
        for day, (temperatures, rain) in days.items():
            if r := actual.get((site, day)):
                pairs = (
                    (max(temperatures, default=None), good(r.temperature_2m_max)),
                    (min(temperatures, default=None), good(r.temperature_2m_min)),
                    (sum(rain) if rain else None, r.precipitation_sum),
                )
                for found, (said, was) in zip(errors[site, (day - first).days], pairs):
                    found += [said - was] if None not in (said, was) else []
    expected = {key: found for key, found in errors.items() if any(found)}
    got = queries.forecast_accuracy(spark, folder).collect()
    assert {r[:2] for r in got} == expected.keys()
    for r in got:
        for i, found in enumerate(expected[r[:2]]):
            count, bias, mae = r[2 + 3 * i : 5 + 3 * i]
            assert count == len(found)
            assert (bias, mae) == (
                (pytest.approx(fmean(found), abs=1e-8), pytest.approx(fmean(map(abs, found)), abs=1e-8)) if found else (None, None)
            )
