"""Sketch-based reports stay inside their stated error against exact answers."""

import math

from stratus import queries
from tests.compare import duck


def test_distinct_estimates_within_five_percent(spark, tables_dir):
    con = duck(tables_dir)
    exact = {}
    for table, time in (("raw_forecast", "forecast_time"), ("raw_air_quality", "measured_at"), ("raw_historical", "date")):
        exact[table] = con.execute(
            f"SELECT count(*), count(DISTINCT (location_id, {time})), count(DISTINCT (location_id, ingested_at)),"
            f" count(DISTINCT location_id) FROM {table}"
        ).fetchone()
    rows = queries.approx_distinct_keys(spark, tables_dir).collect()
    assert sorted(r.table_name for r in rows) == sorted(exact)
    for r in rows:
        n, keys, fetches, locs = exact[r.table_name]
        assert r.rows == n
        for est, true in ((r.distinct_keys, keys), (r.distinct_fetches, fetches), (r.distinct_locations, locs)):
            assert abs(est - true) <= 0.05 * true


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)
