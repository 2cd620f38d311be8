-- Silver values outside their inclusive plausible ranges.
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
stg_air_quality AS (
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY location_id, measured_at
            ORDER BY CAST(ingested_at AS TIMESTAMPTZ) DESC,
                     CAST(pm10 AS DOUBLE) DESC NULLS LAST,
                     CAST(pm2_5 AS DOUBLE) DESC NULLS LAST,
                     CAST(ozone AS DOUBLE) DESC NULLS LAST,
                     CAST(nitrogen_dioxide AS DOUBLE) DESC NULLS LAST) AS rn
        FROM raw_air_quality
    )
    SELECT location_id,
           CAST(pm10 AS DOUBLE) AS pm10,
           CAST(pm2_5 AS DOUBLE) AS pm2_5,
           CAST(ozone AS DOUBLE) AS ozone,
           CAST(nitrogen_dioxide AS DOUBLE) AS nitrogen_dioxide,
           CAST(measured_at AS TIMESTAMP) AS measured_at,
           CAST(ingested_at AS TIMESTAMPTZ) AS ingested_at,
           md5(location_id || '-' || measured_at) AS air_quality_sk
    FROM ranked
    WHERE rn = 1
)
SELECT 'stg_air_quality' AS table_name, 'pm10' AS column_name, air_quality_sk AS sk, pm10 AS value
FROM stg_air_quality WHERE pm10 IS NOT NULL AND NOT (pm10 BETWEEN 0 AND 500)
UNION ALL
SELECT 'stg_air_quality', 'pm2_5', air_quality_sk, pm2_5
FROM stg_air_quality WHERE pm2_5 IS NOT NULL AND NOT (pm2_5 BETWEEN 0 AND 500)
UNION ALL
SELECT 'stg_forecast', 'temperature_2m', forecast_sk, temperature_2m
FROM stg_forecast WHERE temperature_2m IS NOT NULL AND NOT (temperature_2m BETWEEN -70 AND 60)
