-- Per site and local day of the current forecast: hours present and per measure.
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
)
SELECT location_id, CAST(forecast_time AS DATE) AS date_day,
       count(*) AS hours_present,
       count(temperature_2m) AS hours_with_temperature,
       count(precipitation) AS hours_with_precipitation,
       count(windspeed_10m) AS hours_with_windspeed,
       count(relative_humidity) AS hours_with_humidity,
       count(*) FILTER (WHERE temperature_2m IS NOT NULL AND precipitation IS NOT NULL
                        AND windspeed_10m IS NOT NULL AND relative_humidity IS NOT NULL) AS hours_complete,
       count(*) FILTER (WHERE temperature_2m IS NOT NULL AND precipitation IS NOT NULL
                        AND windspeed_10m IS NOT NULL AND relative_humidity IS NOT NULL) = 24 AS is_complete
FROM stg_forecast
GROUP BY 1, 2
