"""Reports for people who use the weather data: accuracy, departures from normal, bad air."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.joins import shuffled, spread

#: Temperatures outside these bounds (degrees Celsius) are glitches and count as missing.
PLAUSIBLE_TEMPERATURES = (-70, 60)
#: Days before and after the same day of earlier years that make up its normal.
NORMAL_SPAN = 7
HOUR = dt.timedelta(hours=1)


def plausible(temperature: str) -> Column:
    return F.when(F.col(temperature).between(*PLAUSIBLE_TEMPERATURES), F.col(temperature))


def bad_air_spells(readings: DataFrame, limit: float) -> DataFrame:
    """Longest runs of consecutive hours with PM2.5 above ``limit``, per location.

    Spells are first found within each month, so that a location with very many
    readings is spread over tasks.  Only those that touch a month's border, two
    a month at most, are then joined to their neighbours.
    """
    month = F.trunc(F.to_date("measured_at"), "month")
    above = readings.where(F.col("pm2_5") > limit).select("location_id", "measured_at", "pm2_5", month.alias("month"))
    number = F.row_number().over(Window.partitionBy("location_id", "month").orderBy("measured_at"))
    # Consecutive hours less their number give the same instant.
    series = F.col("measured_at") - F.make_dt_interval(hours=number)
    spells = (
        above.withColumn("series", series)
        .groupBy("location_id", "month", "series")
        .agg(
            F.min("measured_at").alias("start_time"),
            F.max("measured_at").alias("end_time"),
            F.count("*").alias("hours"),
            F.sum("pm2_5").alias("total"),
            F.min(F.struct((-F.col("pm2_5")).alias("negated"), F.col("measured_at").alias("at"))).alias("peak"),
        )
    )
    opens = F.col("start_time") == F.col("month").cast("timestamp_ntz")
    closes = F.col("end_time") + F.lit(HOUR) == F.add_months("month", 1).cast("timestamp_ntz")
    # Spells at a border share a series for each location; each other one is its own.
    inside = F.when(~(opens | closes), F.col("start_time"))
    in_order = Window.partitionBy("location_id", "inside").orderBy("start_time")
    begins = F.coalesce(F.lag("end_time").over(in_order) + F.lit(HOUR) != F.col("start_time"), F.lit(True))
    return (
        spells.withColumn("inside", inside)
        .withColumn("begins", begins.cast("int"))
        .withColumn("spell", F.sum("begins").over(in_order))
        .groupBy("location_id", "inside", "spell")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("hours").alias("hours"),
            F.sum("total").alias("total"),
            F.min("peak").alias("peak"),
        )
        .select(
            "location_id",
            "start_time",
            "end_time",
            "hours",
            (F.col("total") / F.col("hours")).alias("mean_pm2_5"),
            (-F.col("peak.negated")).alias("peak_pm2_5"),
            F.col("peak.at").alias("peak_time"),
        )
    )


def climate_departures(forecast: DataFrame, archive: DataFrame) -> DataFrame:
    """Each forecast day's maximum temperature against the same time of earlier years.

    An archive day counts for the calendar days up to ``NORMAL_SPAN`` days away
    from it, and both sides meet on location and calendar day.  In years without
    29 February, 28 February stands for it.
    """
    days = (
        forecast.groupBy("location_id", F.to_date("forecast_time").alias("date_day"))
        .agg(F.max(plausible("temperature_2m")).alias("forecast_max"))
        .where(F.col("forecast_max").isNotNull())
        .withColumn("calendar_day", F.date_format("date_day", "MMdd"))
    )
    same_day = F.date_format("near", "MMdd")
    before_missing_day = (same_day == "0228") & (F.date_format(F.date_add("near", 1), "MMdd") == "0301")
    normals = (
        archive.select(F.col("location_id"), "date_day", plausible("temperature_2m_max").alias("normal"))
        .where(F.col("normal").isNotNull())
        .withColumn("offset", F.explode(F.sequence(F.lit(-NORMAL_SPAN), F.lit(NORMAL_SPAN))))
        .withColumn("near", F.date_add("date_day", F.col("offset")))
        .withColumn(
            "calendar_day",
            F.explode(F.when(before_missing_day, F.array(same_day, F.lit("0229"))).otherwise(F.array(same_day))),
        )
        .select("location_id", "calendar_day", F.year("near").alias("normal_year"), "normal")
    )
    matched = days.withColumn("this_year", F.year("date_day")).alias("d").join(
        shuffled(normals).alias("n"),
        (F.col("d.location_id") == F.col("n.location_id"))
        & (F.col("d.calendar_day") == F.col("n.calendar_day"))
        & (F.col("n.normal_year") < F.col("d.this_year")),
        "left",
    )
    # Grouping by the calendar day too keeps the join's partitioning.
    warmer = (F.col("normal") > F.col("forecast_max")).cast("double")
    return (
        matched.groupBy("d.location_id", "d.calendar_day", "date_day", "forecast_max")
        .agg(
            F.count("normal").alias("normal_days"),
            F.avg("normal").alias("mean"),
            F.stddev_samp("normal").alias("spread"),
            F.avg(warmer).alias("warmer"),
        )
        .select(
            "location_id",
            "date_day",
            "forecast_max",
            "normal_days",
            F.round("mean", 9).alias("normal_max"),
            F.round("spread", 9).alias("normal_stddev"),
            F.round(F.col("forecast_max") - F.col("mean"), 9).alias("departure"),
            F.round("warmer", 9).alias("share_warmer"),
        )
    )


def run_days(forecasts: DataFrame) -> DataFrame:
    """The daily maximum, minimum and precipitation of each fetch, with the days ahead.

    ``forecasts`` holds every typed version.  The rows of a fetch are brought together
    once; hours, days and the fetch's first day are then worked out in place.
    """
    run = ["location_id", "ingested_at"]
    first_day = F.min("date_day").over(Window.partitionBy(*run))
    rows = forecasts.select(*run, "forecast_time", plausible("temperature_2m").alias("temperature"), "precipitation")
    return (
        spread(rows, *run, counted=forecasts)
        .groupBy(*run, "forecast_time")
        .agg(F.max("temperature").alias("temperature"), F.max("precipitation").alias("precipitation"))
        .groupBy(*run, F.to_date("forecast_time").alias("date_day"))
        .agg(
            F.max("temperature").alias("max"),
            F.min("temperature").alias("min"),
            F.sum("precipitation").alias("precipitation"),
        )
        .withColumn("lead_days", F.date_diff("date_day", first_day))
    )


def actual_days(archive: DataFrame) -> DataFrame:
    """What was measured on each archived day."""
    return archive.select(
        "location_id",
        "date_day",
        plausible("temperature_2m_max").alias("actual_max"),
        plausible("temperature_2m_min").alias("actual_min"),
        F.col("precipitation_sum").alias("actual_precipitation"),
    )


def forecast_accuracy(forecasts: DataFrame, archive: DataFrame) -> DataFrame:
    """Mean and mean absolute error of forecasts by location and days ahead.

    ``forecasts`` holds every typed version, ``archive`` one row for each day.
    """
    daily, actual = run_days(forecasts), actual_days(archive)
    measures = ("max", "min", "precipitation")
    figures = []
    for measure in measures:
        error = F.col(measure) - F.col(f"actual_{measure}")
        figures += [
            F.count(error).alias(f"days_{measure}"),
            F.round(F.avg(error), 9).alias(f"bias_{measure}"),
            F.round(F.avg(F.abs(error)), 9).alias(f"mae_{measure}"),
        ]
    compared = daily.join(shuffled(actual), ["location_id", "date_day"]).groupBy("location_id", "lead_days").agg(*figures)
    return compared.where(" + ".join(f"days_{measure}" for measure in measures) + " > 0")


#: Fewest earlier forecasts with a known outcome from which a correction is worked out.
LEAST_PAIRS = 10


def corrected_forecasts(forecasts: DataFrame, archive: DataFrame) -> DataFrame:
    """Forecast daily temperatures with the errors taken out that earlier forecasts have shown.

    The line from forecast to actual temperature with the least squared errors is drawn
    through all forecasts of the same location and days ahead whose day had passed when
    the fetch began.  Their sums are combined for each day before anything is ordered,
    so a series has at most two rows for each day, however often it was fetched.
    """
    scale, series = ("max", "min"), ["location_id", "lead_days"]
    daily = run_days(forecasts).where("max IS NOT NULL").select("location_id", "ingested_at", "date_day", "lead_days", *scale)
    compared = daily.join(shuffled(actual_days(archive)), ["location_id", "date_day"])
    terms = {}
    for m in scale:
        x = F.when(F.col(f"actual_{m}").isNotNull(), F.col(m))
        y = F.col(f"actual_{m}")
        values = {"n": F.count(x), "x": F.sum(x), "y": F.sum(F.when(x.isNotNull(), y)), "xx": F.sum(x * x), "xy": F.sum(x * y)}
        terms |= {f"{name}_{m}": value for name, value in values.items()}
        terms |= {f"low_{m}": F.min(x), f"high_{m}": F.max(x)}
    # A day's outcome counts for fetches that begin later, whose day with this lead comes so much later again.
    known = compared.groupBy(*series, F.date_add("date_day", F.col("lead_days") + 1).alias("date_day"))
    known = known.agg(*[value.alias(name) for name, value in terms.items()])
    asked = daily.select(*series, "date_day").distinct().withColumn("asked", F.lit(True))
    so_far = Window.partitionBy(*series).orderBy("date_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda name: (F.min if name.startswith("low") else F.max if name.startswith("high") else F.sum)(name)
    sums = (
        known.unionByName(asked, allowMissingColumns=True)
        .select(*series, "date_day", "asked", *[total(name).over(so_far).alias(name) for name in terms])
        .where("asked")
        .drop("asked")
    )
    columns = []
    for m in scale:
        n, x, y, xx, xy = (F.col(f"{name}_{m}") for name in ("n", "x", "y", "xx", "xy"))
        slope = (n * xy - x * y) / (n * xx - x * x)
        line = (y - slope * x) / n + slope * F.col(m)
        known_line = (n >= LEAST_PAIRS) & (F.col(f"low_{m}") < F.col(f"high_{m}"))
        columns += [
            F.col(m).alias(f"forecast_{m}"),
            F.coalesce(n, F.lit(0)).alias(f"pairs_{m}"),
            F.when(known_line, line).otherwise(F.col(m)).alias(f"corrected_{m}"),
        ]
    return daily.join(sums, [*series, "date_day"]).select("location_id", "ingested_at", "date_day", "lead_days", *columns)
