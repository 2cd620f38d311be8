-- Per site: bronze forecast rows, hours, fetches, deepest version stack and exact repeats.
WITH per_hour AS (
    SELECT location_id, forecast_time, count(*) AS versions FROM raw_forecast GROUP BY 1, 2
),
whole AS (
    SELECT location_id, count(*) AS distinct_rows FROM (
        SELECT DISTINCT forecast_time, temperature_2m, precipitation, windspeed_10m, relativehumidity_2m,
                        location_id, ingested_at
        FROM raw_forecast) GROUP BY 1
)
SELECT r.location_id,
       count(*) AS raw_rows,
       count(DISTINCT r.forecast_time) AS distinct_hours,
       count(DISTINCT r.ingested_at) AS fetches,
       (SELECT max(versions) FROM per_hour p WHERE p.location_id = r.location_id) AS max_versions,
       count(*) - (SELECT distinct_rows FROM whole w WHERE w.location_id = r.location_id) AS repeated_rows,
       min(CAST(r.ingested_at AS TIMESTAMPTZ)) AS first_fetch,
       max(CAST(r.ingested_at AS TIMESTAMPTZ)) AS last_fetch
FROM raw_forecast r
GROUP BY r.location_id
