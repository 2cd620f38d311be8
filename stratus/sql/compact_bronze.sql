-- Per bronze table: rows, exact repeats, versions that no refresh uses, and what is left.
WITH bronze AS (
    SELECT 'raw_forecast' AS table_name, location_id, forecast_time AS reading, ingested_at, count(*) AS copies, 1 AS direction
    FROM raw_forecast
    GROUP BY location_id, forecast_time, ingested_at, temperature_2m, precipitation, windspeed_10m, relativehumidity_2m
    UNION ALL
    SELECT 'raw_air_quality', location_id, measured_at, ingested_at, count(*), 1
    FROM raw_air_quality
    GROUP BY location_id, measured_at, ingested_at, pm10, pm2_5, ozone, nitrogen_dioxide
    UNION ALL
    SELECT 'raw_historical', location_id, date, ingested_at, count(*), -1
    FROM raw_historical
    GROUP BY location_id, date, ingested_at, temperature_2m_max, temperature_2m_min, precipitation_sum, windspeed_10m_max
),
judged AS (
    SELECT *, CAST(ingested_at AS TIMESTAMPTZ) >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
        OR direction * epoch_us(CAST(ingested_at AS TIMESTAMPTZ))
           = max(direction * epoch_us(CAST(ingested_at AS TIMESTAMPTZ))) OVER (PARTITION BY table_name, location_id, reading) AS stays
    FROM bronze
)
SELECT table_name,
       CAST(sum(copies) AS BIGINT) AS rows_before,
       CAST(sum(copies - 1) AS BIGINT) AS repeats_dropped,
       count(*) FILTER (NOT stays) AS superseded_dropped,
       count(*) FILTER (stays) AS rows_after
FROM judged
GROUP BY table_name
