-- Rows, NULLs and unreadable text of every bronze column.
SELECT 'raw_forecast' AS table_name, 'forecast_time' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE forecast_time IS NULL) AS null_count,
       count(*) FILTER (WHERE forecast_time IS NOT NULL AND NOT (regexp_matches(forecast_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$') AND try_strptime(forecast_time, '%Y-%m-%dT%H:%M') IS NOT NULL)) AS unparsable_count
FROM raw_forecast
UNION ALL
SELECT 'raw_forecast' AS table_name, 'temperature_2m' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE temperature_2m IS NULL) AS null_count,
       count(*) FILTER (WHERE temperature_2m IS NOT NULL AND NOT regexp_matches(temperature_2m, '^-?[0-9]+(\.[0-9]+)?$')) AS unparsable_count
FROM raw_forecast
UNION ALL
SELECT 'raw_forecast' AS table_name, 'precipitation' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE precipitation IS NULL) AS null_count,
       count(*) FILTER (WHERE precipitation IS NOT NULL AND NOT regexp_matches(precipitation, '^-?[0-9]+(\.[0-9]+)?$')) AS unparsable_count
FROM raw_forecast
UNION ALL
SELECT 'raw_forecast' AS table_name, 'windspeed_10m' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE windspeed_10m IS NULL) AS null_count,
       count(*) FILTER (WHERE windspeed_10m IS NOT NULL AND NOT regexp_matches(windspeed_10m, '^-?[0-9]+(\.[0-9]+)?$')) AS unparsable_count
FROM raw_forecast
UNION ALL
SELECT 'raw_forecast' AS table_name, 'relativehumidity_2m' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE relativehumidity_2m IS NULL) AS null_count,
       count(*) FILTER (WHERE relativehumidity_2m IS NOT NULL AND NOT regexp_matches(relativehumidity_2m, '^-?[0-9]+(\.0+)?$')) AS unparsable_count
FROM raw_forecast
UNION ALL
SELECT 'raw_forecast' AS table_name, 'location_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE location_id IS NULL) AS null_count,
       count(*) FILTER (WHERE location_id IS NOT NULL AND false) AS unparsable_count
FROM raw_forecast
UNION ALL
SELECT 'raw_forecast' AS table_name, 'ingested_at' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE ingested_at IS NULL) AS null_count,
       count(*) FILTER (WHERE ingested_at IS NOT NULL AND NOT (regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)$') AND TRY_CAST(ingested_at AS TIMESTAMPTZ) IS NOT NULL)) AS unparsable_count
FROM raw_forecast
UNION ALL
SELECT 'raw_air_quality' AS table_name, 'measured_at' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE measured_at IS NULL) AS null_count,
       count(*) FILTER (WHERE measured_at IS NOT NULL AND NOT (regexp_matches(measured_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$') AND try_strptime(measured_at, '%Y-%m-%dT%H:%M') IS NOT NULL)) AS unparsable_count
FROM raw_air_quality
UNION ALL
SELECT 'raw_air_quality' AS table_name, 'pm10' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE pm10 IS NULL) AS null_count,
       count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT regexp_matches(pm10, '^-?[0-9]+(\.[0-9]+)?$')) AS unparsable_count
FROM raw_air_quality
UNION ALL
SELECT 'raw_air_quality' AS table_name, 'pm2_5' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE pm2_5 IS NULL) AS null_count,
       count(*) FILTER (WHERE pm2_5 IS NOT NULL AND NOT regexp_matches(pm2_5, '^-?[0-9]+(\.[0-9]+)?$')) AS unparsable_count
FROM raw_air_quality
UNION ALL
SELECT 'raw_air_quality' AS table_name, 'ozone' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE ozone IS NULL) AS null_count,
       count(*) FILTER (WHERE ozone IS NOT NULL AND NOT regexp_matches(ozone, '^-?[0-9]+(\.[0-9]+)?$')) AS unparsable_count
FROM raw_air_quality
UNION ALL
SELECT 'raw_air_quality' AS table_name, 'nitrogen_dioxide' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE nitrogen_dioxide IS NULL) AS null_count,
       count(*) FILTER (WHERE nitrogen_dioxide IS NOT NULL AND NOT regexp_matches(nitrogen_dioxide, '^-?[0-9]+(\.[0-9]+)?$')) AS unparsable_count
FROM raw_air_quality
UNION ALL
SELECT 'raw_air_quality' AS table_name, 'location_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE location_id IS NULL) AS null_count,
       count(*) FILTER (WHERE location_id IS NOT NULL AND false) AS unparsable_count
FROM raw_air_quality
UNION ALL
SELECT 'raw_air_quality' AS table_name, 'ingested_at' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE ingested_at IS NULL) AS null_count,
       count(*) FILTER (WHERE ingested_at IS NOT NULL AND NOT (regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)$') AND TRY_CAST(ingested_at AS TIMESTAMPTZ) IS NOT NULL)) AS unparsable_count
FROM raw_air_quality
UNION ALL
SELECT 'raw_historical' AS table_name, 'date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE date IS NULL) AS null_count,
       count(*) FILTER (WHERE date IS NOT NULL AND NOT (regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)) AS unparsable_count
FROM raw_historical
UNION ALL
SELECT 'raw_historical' AS table_name, 'temperature_2m_max' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE temperature_2m_max IS NULL) AS null_count,
       count(*) FILTER (WHERE temperature_2m_max IS NOT NULL AND NOT regexp_matches(temperature_2m_max, '^-?[0-9]+(\.[0-9]+)?$')) AS unparsable_count
FROM raw_historical
UNION ALL
SELECT 'raw_historical' AS table_name, 'temperature_2m_min' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE temperature_2m_min IS NULL) AS null_count,
       count(*) FILTER (WHERE temperature_2m_min IS NOT NULL AND NOT regexp_matches(temperature_2m_min, '^-?[0-9]+(\.[0-9]+)?$')) AS unparsable_count
FROM raw_historical
UNION ALL
SELECT 'raw_historical' AS table_name, 'precipitation_sum' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE precipitation_sum IS NULL) AS null_count,
       count(*) FILTER (WHERE precipitation_sum IS NOT NULL AND NOT regexp_matches(precipitation_sum, '^-?[0-9]+(\.[0-9]+)?$')) AS unparsable_count
FROM raw_historical
UNION ALL
SELECT 'raw_historical' AS table_name, 'windspeed_10m_max' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE windspeed_10m_max IS NULL) AS null_count,
       count(*) FILTER (WHERE windspeed_10m_max IS NOT NULL AND NOT regexp_matches(windspeed_10m_max, '^-?[0-9]+(\.[0-9]+)?$')) AS unparsable_count
FROM raw_historical
UNION ALL
SELECT 'raw_historical' AS table_name, 'location_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE location_id IS NULL) AS null_count,
       count(*) FILTER (WHERE location_id IS NOT NULL AND false) AS unparsable_count
FROM raw_historical
UNION ALL
SELECT 'raw_historical' AS table_name, 'ingested_at' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE ingested_at IS NULL) AS null_count,
       count(*) FILTER (WHERE ingested_at IS NOT NULL AND NOT (regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)$') AND TRY_CAST(ingested_at AS TIMESTAMPTZ) IS NOT NULL)) AS unparsable_count
FROM raw_historical
