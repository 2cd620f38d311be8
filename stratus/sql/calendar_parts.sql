-- Calendar parts of every local day with forecast readings.
SELECT DISTINCT CAST(CAST(forecast_time AS TIMESTAMP) AS DATE) AS date_day,
       CAST(year(CAST(forecast_time AS TIMESTAMP)) AS INTEGER) AS year_number,
       CAST(month(CAST(forecast_time AS TIMESTAMP)) AS INTEGER) AS month_number,
       CAST(dayofweek(CAST(forecast_time AS TIMESTAMP)) + 1 AS INTEGER) AS day_of_week,
       dayofweek(CAST(forecast_time AS TIMESTAMP)) IN (0, 6) AS is_weekend
FROM raw_forecast
