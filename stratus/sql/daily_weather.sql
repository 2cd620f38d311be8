-- Daily rollup of the current forecast per location and local day.
WITH stg_forecast AS (
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY location_id, forecast_time
            ORDER BY CAST(ingested_at AS TIMESTAMPTZ) DESC,
                     CAST(temperature_2m AS DOUBLE) DESC NULLS LAST,
                     CAST(precipitation AS DOUBLE) DESC NULLS LAST,
                     CAST(windspeed_10m AS DOUBLE) DESC NULLS LAST,
                     CAST(relativehumidity_2m AS DOUBLE) DESC NULLS LAST) AS rn
        FROM raw_forecast
    )
    SELECT location_id,
           CAST(forecast_time AS TIMESTAMP) AS forecast_time,
           CAST(temperature_2m AS DOUBLE) AS temperature_2m,
           CAST(precipitation AS DOUBLE) AS precipitation,
           CAST(windspeed_10m AS DOUBLE) AS windspeed_10m,
           CAST(trunc(CAST(relativehumidity_2m AS DOUBLE)) AS INTEGER) AS relative_humidity,
           CAST(ingested_at AS TIMESTAMPTZ) AS ingested_at,
           md5(location_id || '-' || forecast_time) AS forecast_sk
    FROM ranked
    WHERE rn = 1
),
daily_weather AS (
    SELECT location_id, CAST(forecast_time AS DATE) AS date_day,
           avg(temperature_2m) AS average_temperature,
           avg(relative_humidity) AS average_humidity,
           avg(windspeed_10m) AS average_windspeed,
           sum(precipitation) AS sum_precipitation
    FROM stg_forecast
    GROUP BY 1, 2
)
SELECT * FROM daily_weather
