-- Silver rows whose location is not in the location dimension.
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
),
stg_historical AS (
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY location_id, date
            ORDER BY CAST(ingested_at AS TIMESTAMPTZ) ASC,
                     CAST(temperature_2m_max AS DOUBLE) DESC NULLS LAST,
                     CAST(temperature_2m_min AS DOUBLE) DESC NULLS LAST,
                     CAST(precipitation_sum AS DOUBLE) DESC NULLS LAST,
                     CAST(windspeed_10m_max AS DOUBLE) DESC NULLS LAST) AS rn
        FROM raw_historical
    )
    SELECT location_id,
           CAST(temperature_2m_max AS DOUBLE) AS temperature_2m_max,
           CAST(temperature_2m_min AS DOUBLE) AS temperature_2m_min,
           CAST(precipitation_sum AS DOUBLE) AS precipitation_sum,
           CAST(windspeed_10m_max AS DOUBLE) AS windspeed_10m_max,
           CAST(ingested_at AS TIMESTAMPTZ) AS ingested_at,
           CAST(date AS DATE) AS date_day,
           md5(location_id || '-' || date) AS historical_sk
    FROM ranked
    WHERE rn = 1
)
SELECT 'stg_forecast' AS table_name, forecast_sk AS sk, location_id FROM stg_forecast
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'stg_air_quality', air_quality_sk, location_id FROM stg_air_quality
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'stg_historical', historical_sk, location_id FROM stg_historical
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
