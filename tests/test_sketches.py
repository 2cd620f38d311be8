"""Percentiles from merged daily sketches stay close to exact ones."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

from stratus import queries
from stratus.operators import sketches


def test_rolling_percentiles_are_within_their_error(spark, small_dir):
    values = defaultdict(list)
    for r in queries._silver(spark, small_dir, queries.AIR_QUALITY).collect():
        values[r.location_id, r.measured_at.date()].append((r.pm2_5, r.pm10))
    found = queries.rolling_air_percentiles(spark, small_dir).collect()
    assert {(r.location_id, r.date_day) for r in found} == set(values)
    for r in found:
        days = [values[r.location_id, r.date_day - dt.timedelta(n)] for n in range(30) if (r.location_id, r.date_day - dt.timedelta(n)) in values]
        for i, measure in enumerate(("pm2_5", "pm10")):
            exact = sorted(v[i] for day in days for v in day if v[i] is not None)
            assert r[f"{measure}_values"] == len(exact)
            for name, rank in (("median", 0.5), ("p95", 0.95)):
                value = r[f"{measure}_{name}"]
                low, high = bisect_left(exact, value), bisect_right(exact, value)
                # Twice the usual error leaves room for the one case in a hundred.
                assert low / len(exact) - 0.035 <= rank <= high / len(exact) + 0.035


def test_days_without_values_and_outside_the_range(spark):
    rows = [("a", dt.datetime(2026, 1, d, h), v) for d, h, v in ((1, 0, 1.0), (1, 1, 2.0), (2, 0, None), (3, 0, 9.0), (9, 0, None))]
    readings = spark.createDataFrame(rows, "location_id string, measured_at timestamp_ntz, x double")
    daily = sketches.daily_sketches(readings, "measured_at", ["x"])
    found = sketches.rolling_percentiles(daily, ["x"], 3, {"top": 1.0, "least": 0.0}).collect()
    want = {1: (2, 2.0, 1.0), 2: (2, 2.0, 1.0), 3: (3, 9.0, 1.0), 9: (0, None, None)}
    assert {r.date_day.day: (r.x_values, r.x_top, r.x_least) for r in found} == want
