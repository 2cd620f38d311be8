"""Each check trips on rows built to violate it; results ignore the session time zone."""

import os

from stratus import queries
from stratus.operators import checks
from stratus.plans.refresh import gated_refresh
from stratus.sources.tables import BRONZE_SCHEMAS
from tests.compare import assert_same_rows, rows_of_spark


def test_each_check_kind_trips(spark):
    df = spark.createDataFrame(
        [("a", 1.0, -0.1), ("a", 500.0, None), (None, 500.1, -150.0), ("b", None, -100.0)],
        "k string, v double, t double",
    )
    parent = spark.createDataFrame([("a",), ("a",)], "k string")
    assert [tuple(r) for r in checks.unique_violations(df, "k").collect()] == [("a", 2)]
    assert checks.not_null_violations(df, "k").count() == 1
    assert [r.k for r in checks.relationship_violations(df, "k", parent, "k").collect()] == ["b"]
    assert sorted(r.v for r in checks.between_violations(df, "v", 0, 500).collect()) == [500.1]
    assert sorted(r.t for r in checks.negative_violations(df, "t").collect()) == [-150.0, -100.0, -0.1]
    assert [r.t for r in df.where(checks.extreme_cold("t")).collect()] == [-150.0]


def _bronze(spark, rows, feed):
    return spark.createDataFrame(rows, BRONZE_SCHEMAS[feed])


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    before = rows_of_spark(queries.daily_weather(spark, small_dir))
    typed = rows_of_spark(queries.typed_forecast(spark, small_dir).drop("ingested_at"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(rows_of_spark(queries.daily_weather(spark, small_dir)), before)
        assert_same_rows(rows_of_spark(queries.typed_forecast(spark, small_dir).drop("ingested_at")), typed)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
