"""Large tables are spread over tasks and never sent whole to one place."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from stratus import queries
from stratus.feeds import ARCHIVE, FORECAST
from stratus.functions.casts import to_instant
from stratus.operators import joins
from stratus.plans import insights
from stratus.plans.compaction import with_use
from stratus.sinks.store import TableStore
from stratus.sources.tables import read_bronze


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normals_are_not_broadcast(spark, small_dir):
    assert "Broadcast" not in plan_of(queries.climate_departures(spark, small_dir))


def test_versions_are_shuffled_before_they_are_sorted(spark, small_dir):
    plan = plan_of(queries.dedup_latest(spark, small_dir))
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange") :]


def test_compaction_keeps_a_day_of_a_location_in_one_task(spark, small_dir):
    rows = with_use(read_bronze(spark, small_dir, FORECAST), FORECAST, queries.KEEP_FROM)
    day = ["location_id", F.left("forecast_time", F.lit(10)).alias("day")]
    tasks = rows.select(*day, F.spark_partition_id().alias("task")).groupBy("location_id", "day").agg(F.count_distinct("task").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] == 1


def test_fetches_use_all_partitions(spark, small_dir):
    assert "REPARTITION_BY_NUM" in plan_of(insights.run_days(queries.typed_forecast(spark, small_dir)))


BY_DAY = r"SortMergeJoin \[location_id#\d+, date_day#\d+\]"


def test_forecasts_meet_actual_days_without_a_broadcast(spark, small_dir):
    typed, archive = queries.typed_forecast(spark, small_dir), queries._silver(spark, small_dir, ARCHIVE)
    for report in (insights.forecast_accuracy, insights.corrected_forecasts):
        assert re.search(BY_DAY, plan_of(report(typed, archive)))


def test_fetches_of_large_tables_get_more_partitions(spark, small_dir, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    typed = queries.typed_forecast(spark, small_dir)
    plan = plan_of(insights.run_days(typed))
    assert int(re.search(r"hashpartitioning\(location_id#\d+, ingested_at#\d+, (\d+)\)", plan)[1]) >= typed.count() / 100


def test_versions_of_large_tables_get_more_partitions(spark, small_dir, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    least = read_bronze(spark, small_dir, FORECAST).count() / 100
    assert least > int(spark.conf.get("spark.sql.shuffle.partitions"))
    for query in (queries.dedup_latest, queries.daily_weather):
        sizes = re.findall(r"hashpartitioning\(__near#\d+L?, (\d+)\)", plan_of(query(spark, small_dir)))
        assert sizes and min(map(int, sizes)) >= least


@pytest.mark.parametrize("query", [queries.refresh_touched_days, queries.keyed_upsert])
def test_tables_are_counted_without_reading_their_rows(spark, small_dir, monkeypatch, query):
    counted, frame = [], type(spark.range(1))
    count = frame.count

    def recorded(self):
        counted.append(plan_of(self))
        return count(self)

    monkeypatch.setattr(frame, "count", recorded)
    query(spark, small_dir)
    assert counted and not [plan for plan in counted if "Filter (" in plan]


def test_instants_are_parsed_once(spark, small_dir):
    plan = plan_of(read_bronze(spark, small_dir, FORECAST).select(to_instant("ingested_at").alias("instant")))
    assert len(re.findall(r"cast\(ingested_at#\d+ as ", plan)) == 1


def test_upserts_into_large_tables_get_more_partitions(spark, small_dir, monkeypatch):
    plans, write = [], TableStore._write

    def recorded(self, rows, *args):
        plans.append(plan_of(rows))
        return write(self, rows, *args)

    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    monkeypatch.setattr(TableStore, "_write", recorded)
    queries.keyed_upsert(spark, small_dir)
    sizes = [int(n) for n in re.findall(r"hashpartitioning\(forecast_sk#\d+, (\d+)\)", plans[-1])]
    assert len(sizes) == 2 and min(sizes) > int(spark.conf.get("spark.sql.shuffle.partitions"))
