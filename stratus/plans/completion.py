"""Air-quality series and days completed from what surrounds them, in time or in space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.feeds import AIR_QUALITY
from stratus.plans.gold import AIR_QUALITY_COLUMNS, DAY_KEY

POLLUTANTS = AIR_QUALITY.variables
#: Values of these outside the bounds (µg/m³) are glitches and count as missing.
BOUNDED, BOUNDS = ("pm10", "pm2_5"), (0, 500)
#: A reading is compared with those at most so many hours away.
NEAR_HOURS = 12
#: A spike differs from their median by more than this many times their median difference from it.
SPIKE_FACTOR = 10
#: Longest gap between readings that is filled in, in hours.
LONGEST_GAP = 3
#: Hours of a location that one task looks at together, and those it sees beyond them.
STRETCH, MARGIN = 720, NEAR_HOURS + LONGEST_GAP

#: Kilometres: the Earth's radius, and how far away a location may be to stand in for another.
RADIUS, REACH = 6371.0, 300.0


def median(values: Column) -> Column:
    """The median of an array without NULLs; of an even number, the mean of the middle two."""
    middle = lambda s: (F.get(s, F.floor((F.size(s) - 1) / 2).cast("int")) + F.get(s, F.floor(F.size(s) / 2).cast("int"))) / 2
    return F.transform(F.array(F.array_sort(values)), middle)[0]


def clean_air_quality(readings: DataFrame) -> DataFrame:
    """Every hour of each location's series, for each pollutant, without spikes and with short gaps filled.

    ``readings`` has one row for each location and hour.  Each location's hours are cut
    into stretches that see a little of their neighbours, so that a location with very
    many readings is spread over tasks and a border changes nothing.
    """
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    day = F.date_diff(F.to_date("measured_at"), F.lit("1970-01-01").cast("date"))
    valid = [F.when(F.col(p).between(*BOUNDS), F.col(p)).alias(p) if p in BOUNDED else F.col(p) for p in POLLUTANTS]
    hourly = readings.select("location_id", (day * 24 + F.hour("measured_at")).cast("long").alias("hour"), *valid)
    stretch = lambda hour: F.floor(F.col(hour) / STRETCH)
    spans = (
        hourly.groupBy("location_id")
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .select("*", F.explode(F.sequence(stretch("first"), stretch("last"))).alias("stretch"))
        .withColumn("hour", F.greatest(F.col("first"), F.col("stretch") * STRETCH - MARGIN))
        .withColumn("until", F.least(F.col("last"), (F.col("stretch") + 1) * STRETCH - 1 + MARGIN))
        .drop("first", "last")
    )
    # A reading goes to each stretch that sees it; one without a location belongs to no series.
    seen_by = F.sequence(*[F.floor((F.col("hour") + margin) / STRETCH) for margin in (-MARGIN, MARGIN)])
    seen = hourly.where("location_id IS NOT NULL").withColumn("stretch", F.explode(seen_by))
    # Only readings and spans are moved.  A span becomes its hours where the readings are, and gives way to them.
    # Until it does, an hour can have two rows, so there are twice as many tasks as are set, which keeps them small.
    tasks = 2 * int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = seen.unionByName(spans, allowMissingColumns=True).repartition(tasks, "location_id", "stretch")
    series = series.withColumn("hour", F.explode(F.sequence("hour", F.coalesce("until", "hour"))))
    in_order = Window.partitionBy("location_id", "stretch").orderBy("hour")
    next_hour = F.lead("hour").over(in_order.orderBy("hour", F.col("until").isNull()))
    series = series.withColumn("next", next_hour).where("until IS NULL OR next IS NULL OR next > hour")
    near = in_order.rowsBetween(-NEAR_HOURS, NEAR_HOURS)
    before, after = in_order.rowsBetween(-LONGEST_GAP, -1), in_order.rowsBetween(1, LONGEST_GAP)
    # One pass over the sorted hours for each group of columns; no further shuffle.
    series = series.select("*", *[F.collect_list(p).over(near).alias(f"near_{p}") for p in POLLUTANTS])
    series = series.select("location_id", "stretch", "hour", *POLLUTANTS, *[_is_spike(p).alias(f"spike_{p}") for p in POLLUTANTS])
    kept = {p: F.when(~F.col(f"spike_{p}"), F.struct("hour", F.col(p).alias("value"))) for p in POLLUTANTS}
    kept = {p: F.when(F.col(p).isNotNull(), reading) for p, reading in kept.items()}
    series = series.select("*", *[reading.alias(f"kept_{p}") for p, reading in kept.items()])
    neighbours = [F.last(f"kept_{p}", True).over(before).alias(f"before_{p}") for p in POLLUTANTS]
    neighbours += [F.first(f"kept_{p}", True).over(after).alias(f"after_{p}") for p in POLLUTANTS]
    series = series.select("*", *neighbours).where(stretch("hour") == F.col("stretch"))
    rows = F.explode(F.array(*[_completed(p) for p in POLLUTANTS]))
    measured_at = (start + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("measured_at")
    return series.select("location_id", measured_at, rows.alias("r")).select(
        "location_id", "r.pollutant", "measured_at", "r.value", "r.origin", "r.is_spike"
    )


def _is_spike(pollutant: str) -> Column:
    value, near = F.col(pollutant), F.col(f"near_{pollutant}")

    def far(middle: Column) -> Column:
        spread = median(F.transform(near, lambda v: F.abs(v - middle)))
        return F.round(F.abs(value - middle), 6) > F.round(SPIKE_FACTOR * spread, 6)

    return F.coalesce(F.transform(F.array(median(near)), far)[0], F.lit(False))


def _completed(pollutant: str) -> Column:
    """A pollutant's value in an hour, and where it comes from."""
    own, before, after = (F.col(f"{part}_{pollutant}") for part in ("kept", "before", "after"))
    span = after["hour"] - before["hour"]
    between = before["value"] + (after["value"] - before["value"]) * (F.col("hour") - before["hour"]) / span
    fills = own.isNull() & F.coalesce(span <= LONGEST_GAP + 1, F.lit(False))
    return F.struct(
        F.lit(pollutant).alias("pollutant"),
        F.when(fills, between).otherwise(own["value"]).alias("value"),
        F.when(own.isNotNull(), F.lit("measured")).when(fills, F.lit("interpolated")).otherwise(F.lit("missing")).alias("origin"),
        F.col(f"spike_{pollutant}").alias("is_spike"),
    )


def near_locations(locations: DataFrame, reach: float = REACH) -> DataFrame:
    """Pairs of different ids at most ``reach`` kilometres apart, with their distance.

    ``locations`` has ``location_id``, ``lat`` and ``lon`` as numbers.  Places are put into
    cubes with sides of ``reach``, and only those in the same or touching cubes are compared,
    which holds at the poles and the date line too.  If an id has several rows, its
    shortest distance counts.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = [F.floor(RADIUS * axis / reach).alias(name) for name, axis in axes.items()]
    placed = locations.where("lat IS NOT NULL AND lon IS NOT NULL").distinct().select("location_id", "lat", "lon", *cubes)
    others = placed.withColumnsRenamed({"location_id": "near_id", "lat": "near_lat", "lon": "near_lon"})
    for axis in axes:
        others = others.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    half = lambda angle: F.pow(F.sin(angle / 2), 2)
    chord = half(F.radians(F.col("near_lat")) - lat) + F.cos(lat) * F.cos(F.radians("near_lat")) * half(F.radians(F.col("near_lon")) - lon)
    distance = F.round(2 * RADIUS * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))), 3)
    return (
        placed.join(others, list(axes))
        .where("location_id <> near_id")
        .groupBy("location_id", "near_id")
        .agg(F.min(distance).alias("distance"))
        .where(F.col("distance") <= reach)
    )


def filled_air_quality(weather_days: DataFrame, air_quality_days: DataFrame, locations: DataFrame) -> DataFrame:
    """Each weather day's pollutant averages, missing ones taken from the nearest location that has them.

    Only averages of a location's own readings serve as a source.  Among equally near
    locations the one with the smallest id is taken.
    """
    own = weather_days.select(*DAY_KEY).join(air_quality_days, DAY_KEY, "left").select(*DAY_KEY, *AIR_QUALITY_COLUMNS)
    lacking = own.where(" OR ".join(f"{c} IS NULL" for c in AIR_QUALITY_COLUMNS)).select(*DAY_KEY)
    theirs = air_quality_days.select(F.col("location_id").alias("near_id"), "date_day", *AIR_QUALITY_COLUMNS)
    offer = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("distance", "near_id", c))).alias(f"near_{c}")
    offers = (
        lacking.join(near_locations(locations), "location_id")
        .join(theirs, ["near_id", "date_day"])
        .groupBy(*DAY_KEY)
        .agg(*map(offer, AIR_QUALITY_COLUMNS))
    )
    columns = []
    for c in AIR_QUALITY_COLUMNS:
        columns.append(F.coalesce(F.col(c), F.col(f"near_{c}")[c]).alias(c))
        source = F.when(F.col(c).isNotNull(), F.col("location_id")).otherwise(F.col(f"near_{c}")["near_id"])
        columns.append(source.alias(c.replace("average", "source")))
    return own.join(offers, DAY_KEY, "left").select(*DAY_KEY, *columns)
