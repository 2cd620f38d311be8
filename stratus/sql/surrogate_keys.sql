-- Surrogate key of every distinct natural key of the three feeds and the seed.
SELECT feed, location_id, time_text,
       md5(CASE WHEN feed = 'location' THEN location_id ELSE location_id || '-' || time_text END) AS sk
FROM (
    SELECT DISTINCT 'forecast' AS feed, location_id, forecast_time AS time_text FROM raw_forecast
    UNION ALL SELECT DISTINCT 'air_quality', location_id, measured_at FROM raw_air_quality
    UNION ALL SELECT DISTINCT 'archive', location_id, date FROM raw_historical
    UNION ALL SELECT DISTINCT 'location', location_id, CAST(NULL AS VARCHAR) FROM locations
)
