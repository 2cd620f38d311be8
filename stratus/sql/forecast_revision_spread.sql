-- Per site and local day: spread of the forecast temperature across fetches of an hour.
WITH per_hour AS (
    SELECT location_id, CAST(forecast_time AS TIMESTAMP) AS hour, count(*) AS versions,
           max(CAST(temperature_2m AS DOUBLE)) - min(CAST(temperature_2m AS DOUBLE)) AS spread
    FROM raw_forecast
    GROUP BY 1, 2
)
SELECT location_id, CAST(hour AS DATE) AS date_day, sum(versions)::BIGINT AS versions, count(*) AS hours,
       max(spread) AS max_hour_spread, avg(spread) AS mean_hour_spread
FROM per_hour
GROUP BY 1, 2
