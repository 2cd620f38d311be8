-- Newest bronze version of every forecast hour, ties to the greatest texts.
WITH ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY location_id, forecast_time) AS versions,
           row_number() OVER (
               PARTITION BY location_id, forecast_time
               ORDER BY CAST(ingested_at AS TIMESTAMPTZ) DESC,
                        temperature_2m DESC NULLS LAST, precipitation DESC NULLS LAST,
                        windspeed_10m DESC NULLS LAST, relativehumidity_2m DESC NULLS LAST,
                        ingested_at DESC) AS rn
    FROM raw_forecast
)
SELECT forecast_time, temperature_2m, precipitation, windspeed_10m, relativehumidity_2m,
       location_id, ingested_at, versions
FROM ranked
WHERE rn = 1
