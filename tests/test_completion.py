"""Completed series and corrected forecasts against plain Python versions, on stored and made-up rows."""

import datetime as dt
import os
import re
from collections import defaultdict
from math import asin, cos, radians, sin, sqrt
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from stratus import queries
from stratus.feeds import AIR_QUALITY
from stratus.plans import completion, insights

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
AIR = "location_id string, measured_at timestamp_ntz, pm10 double, pm2_5 double, ozone double, nitrogen_dioxide double"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def cleaned_by_hand(rows):
    hours, readings = defaultdict(list), defaultdict(dict)
    for r in rows:
        hours[r.location_id].append(r.measured_at)
        for p in AIR_QUALITY.variables:
            if r[p] is not None and (p not in ("pm10", "pm2_5") or 0 <= r[p] <= 500):
                readings[r.location_id, p][r.measured_at] = r[p]
    for site, times in hours.items():
        for p in AIR_QUALITY.variables:
            own, spikes = readings[site, p], set()
            for t, value in own.items():
                near = [own[u] for n in range(-12, 13) if (u := t + n * HOUR) in own]
                middle = median(near)
                if round(abs(value - middle), 6) > round(10 * median(abs(v - middle) for v in near), 6):
                    spikes.add(t)
            kept = sorted(t for t in own if t not in spikes)
            found = {t: (own[t], "measured") for t in kept}
            for a, b in zip(kept, kept[1:]):
                gap = int((b - a) / HOUR)
                for n in range(1, gap if gap <= 4 else 0):
                    found[a + n * HOUR] = (own[a] + (own[b] - own[a]) * n / gap, "interpolated")
            for n in range(int((max(times) - min(times)) / HOUR) + 1):
                t = min(times) + n * HOUR
                value, origin = found.get(t, (None, "missing"))
                yield (site, p, t), (value if value is None else pytest.approx(value), origin, t in spikes)


def as_dict(frame, keys):
    rows = [tuple(r) for r in frame.collect()]
    found = {r[:keys]: r[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_clean_series(spark, folder):
    rows = queries._silver(spark, folder, AIR_QUALITY)
    assert as_dict(queries.clean_air_quality(spark, folder), 3) == dict(cleaned_by_hand(rows.collect()))


def test_spikes_and_gaps_at_the_border_of_a_stretch(spark):
    # Hour 720 * n of the count from 1970 begins a stretch.
    border = dt.datetime(1970, 1, 1) + 720 * 700 * HOUR
    rows = []
    for n in range(-40, 41):
        value = None if n in (-3, -2, -1, 5, 6, 7, 8) else 90.0 if n in (0, -20) else 10.0 + n % 3
        rows.append(("a", border + n * HOUR, value, value, None, 3.0))
    air = spark.createDataFrame([r for r in rows if r[2] is not None or r[1] != border - HOUR], AIR)
    found = as_dict(completion.clean_air_quality(air), 3)
    assert found == dict(cleaned_by_hand(air.collect()))
    assert found["a", "pm10", border] == (None, "missing", True)
    assert found["a", "pm10", border - 20 * HOUR][1:] == ("interpolated", True)


def test_series_of_repeated_hours_and_without_a_location(spark):
    at = dt.datetime(2026, 3, 1)
    rows = [("a", at, 1.0), ("a", at + HOUR, 2.0), ("a", at + HOUR, 2.0), ("a", at + 4 * HOUR, 5.0)]
    rows += [(None, at, 7.0), (None, at + 2 * HOUR, 7.0), ("b", None, 3.0)]
    air = spark.createDataFrame([(*r, None, None, None) for r in rows], AIR)
    found = completion.clean_air_quality(air).where("pollutant = 'pm10'").collect()
    assert sorted(((r.measured_at - at) // HOUR, r.value, r.origin) for r in found if r.location_id == "a") == [
        (0, 1.0, "measured"),
        (1, 2.0, "measured"),
        (1, 2.0, "measured"),
        (2, 3.0, "interpolated"),
        (3, 4.0, "interpolated"),
        (4, 5.0, "measured"),
    ]
    others = sorted((r.location_id, (r.measured_at - at) // HOUR, r.value, r.origin) for r in found if r.location_id != "a")
    assert others == [(None, n, None, "missing") for n in range(3)]


def test_readings_of_a_series_are_moved_once(spark):
    air = spark.createDataFrame([], AIR)
    plan = completion.clean_air_quality(air)._jdf.queryExecution().executedPlan().toString()
    # The other one moves the first and last hour of each location.
    assert plan.count("Exchange ") == 2
    # Readings and generated hours are sorted together, in twice as many tasks.
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert re.search(rf"hashpartitioning\(location_id#\d+, stretch#\d+L, {tasks}\)", plan)


def away(a, b):
    lat, lon, lat2, lon2 = map(radians, (*a, *b))
    h = sin((lat2 - lat) / 2) ** 2 + cos(lat) * cos(lat2) * sin((lon2 - lon) / 2) ** 2
    return round(2 * 6371 * asin(sqrt(min(h, 1))), 3)


def filled_by_hand(days, air, locations):
    places, columns = defaultdict(set), [c for c in air[0].asDict() if c.startswith("average")]
    for r in locations:
        if r.lat is not None and r.lon is not None:
            places[r.location_id].add((r.lat, r.lon))
    own = {(r.location_id, r.date_day): r for r in air}
    for site, day in days:
        found = []
        for c in columns:
            mine = own.get((site, day))
            if mine and mine[c] is not None:
                found += [pytest.approx(mine[c]), site]
                continue
            offers = [
                (min(away(a, b) for a in places[site] for b in places[s]), s, r[c])
                for (s, d), r in own.items()
                if d == day and s != site and r[c] is not None and places.get(s) and places.get(site)
            ]
            best = min((o for o in offers if o[0] <= 300), default=None)
            found += [pytest.approx(best[2]), best[1]] if best else [None, None]
        yield (site, day), tuple(found)


def test_near_locations_at_the_date_line_the_pole_and_in_ties(spark):
    places = [("a", 0.0, 179.9), ("b", 0.0, -179.9), ("c", 89.9, 0.0), ("d", 89.9, 180.0), ("e", 50.0, 4.0), ("f", 50.0, 4.0),
              ("g", 50.0, 8.0), ("g", 50.0, 20.0), ("h", None, 4.0), ("i", 52.0, 4.0), ("j", 52.7, 4.0)]
    frame = spark.createDataFrame(places, "location_id string, lat double, lon double")
    found = {(r.location_id, r.near_id): r.distance for r in completion.near_locations(frame).collect()}
    want = {}
    for a, *x in places:
        for b, *y in places:
            if a != b and None not in (*x, *y):
                want[a, b] = min(away(x, y), want.get((a, b), 1e9))
    assert found == {pair: pytest.approx(d, abs=2e-3) for pair, d in want.items() if d <= 300}


def corrected_by_hand(days, actual):
    """``days``: (site, fetch, day, lead, max, min); ``actual``: (site, day) to (max, min)."""
    for site, run, day, lead, *forecast in days:
        found = []
        for i, x in enumerate(forecast):
            pairs = [
                (r[4 + i], actual[site, r[2]][i])
                for r in days
                if r[0] == site and r[3] == lead and r[2] < day - lead * DAY and actual.get((site, r[2]), (None, None))[i] is not None
            ]
            value = x
            if len(pairs) >= 10 and len({a for a, _ in pairs}) > 1:
                mx, my = fmean(a for a, _ in pairs), fmean(b for _, b in pairs)
                value = my + (x - mx) * sum((a - mx) * (b - my) for a, b in pairs) / sum((a - mx) ** 2 for a, _ in pairs)
            found += [x, len(pairs), pytest.approx(value, rel=1e-6, abs=1e-6)]
        yield (site, run, day, lead), tuple(found)


def test_corrected_forecasts(spark, folder):
    forecasts, archive = queries.typed_forecast(spark, folder), queries._silver(spark, folder, queries.ARCHIVE)
    days = [(r.location_id, r.ingested_at, r.date_day, r.lead_days, r.max, r.min) for r in insights.run_days(forecasts).where("max IS NOT NULL").collect()]
    actual = {(r.location_id, r.date_day): (r.actual_max, r.actual_min) for r in insights.actual_days(archive).collect()}
    # The busiest location has most of the pairs; comparing all of it by hand takes too long.
    sites = sorted({d[0] for d in days})[:8]
    found = as_dict(insights.corrected_forecasts(forecasts.where(F.col("location_id").isin(sites)), archive), 4)
    assert found == dict(corrected_by_hand([d for d in days if d[0] in sites], actual))


def test_a_steady_error_is_corrected_on_later_days(spark):
    start, rows, archive = dt.date(2026, 1, 1), [], []
    for n in range(40):
        day = start + n * DAY
        real = 10.0 + (n * 7) % 11
        archive.append(("a", day, real, real - 5, 0.0))
        at = dt.datetime.combine(day, dt.time(6), dt.timezone.utc)
        for hour, shift in ((3, -5), (15, 0)):
            rows.append(("a", at, dt.datetime.combine(day, dt.time(hour)), 1.2 * (real + shift) + 3, 0.0))
    forecasts = spark.createDataFrame(rows, "location_id string, ingested_at timestamp, forecast_time timestamp_ntz, temperature_2m double, precipitation double")
    archived = spark.createDataFrame(archive, "location_id string, date_day date, temperature_2m_max double, temperature_2m_min double, precipitation_sum double")
    found = {r.date_day: r for r in insights.corrected_forecasts(forecasts, archived).collect()}
    assert [found[start + n * DAY].pairs_max for n in (0, 9, 10, 39)] == [0, 9, 10, 39]
    for site, day, high, low, _ in archive:
        if day < start + 10 * DAY:
            assert found[day].corrected_max == found[day].forecast_max
        else:
            assert found[day].corrected_max == pytest.approx(high) and found[day].corrected_min == pytest.approx(low)
