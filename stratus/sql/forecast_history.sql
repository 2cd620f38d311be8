-- Series of successive equal versions of each forecast hour, with the time during which they were current.
WITH typed AS (
    SELECT location_id, forecast_time, CAST(ingested_at AS TIMESTAMPTZ) AS fetched,
           CAST(temperature_2m AS DOUBLE) AS temperature_2m,
           CAST(precipitation AS DOUBLE) AS precipitation,
           CAST(windspeed_10m AS DOUBLE) AS windspeed_10m,
           CAST(trunc(CAST(relativehumidity_2m AS DOUBLE)) AS INTEGER) AS relative_humidity
    FROM raw_forecast
),
versions AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY location_id, forecast_time, fetched
        ORDER BY temperature_2m DESC NULLS LAST, precipitation DESC NULLS LAST,
                 windspeed_10m DESC NULLS LAST, relative_humidity DESC NULLS LAST) = 1
),
compared AS (
    SELECT *, row_number() OVER w AS number,
           lag((temperature_2m, precipitation, windspeed_10m, relative_humidity)) OVER w
               IS DISTINCT FROM (temperature_2m, precipitation, windspeed_10m, relative_humidity) AS changed
    FROM versions
    WINDOW w AS (PARTITION BY location_id, forecast_time ORDER BY fetched)
),
starts AS (
    SELECT * FROM compared WHERE changed OR number = 1
),
totals AS (
    SELECT location_id, forecast_time, count(*) AS total FROM versions GROUP BY ALL
)
SELECT s.location_id, CAST(s.forecast_time AS TIMESTAMP) AS forecast_time, s.fetched AS valid_from,
       lead(s.fetched) OVER w AS valid_to,
       coalesce(lead(s.number) OVER w, t.total + 1) - s.number AS versions,
       s.temperature_2m, s.precipitation, s.windspeed_10m, s.relative_humidity
FROM starts s JOIN totals t USING (location_id, forecast_time)
WINDOW w AS (PARTITION BY s.location_id, s.forecast_time ORDER BY s.fetched)
