-- Daily fact surrogate keys that occur more than once, with their counts.
WITH fct_daily_weather AS (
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
    ),
    daily_weather AS (
        SELECT location_id, CAST(forecast_time AS DATE) AS date_day,
               avg(temperature_2m) AS average_temperature,
               avg(relative_humidity) AS average_humidity,
               avg(windspeed_10m) AS average_windspeed,
               sum(precipitation) AS sum_precipitation
        FROM stg_forecast
        GROUP BY 1, 2
    ),
    daily_air_quality AS (
        SELECT location_id, CAST(measured_at AS DATE) AS date_day,
               avg(pm10) AS average_pm10, avg(pm2_5) AS average_pm2_5,
               avg(ozone) AS average_ozone, avg(nitrogen_dioxide) AS average_nitrogen_dioxide
        FROM stg_air_quality
        GROUP BY 1, 2
    ),
    dim_date AS (
        SELECT CAST(d AS DATE) AS date_day,
               CAST(year(d) AS INTEGER) AS year_number,
               CAST(month(d) AS INTEGER) AS month_number,
               CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
               dayofweek(d) IN (0, 6) AS is_weekend
        FROM range(DATE '2020-01-01', DATE '2027-07-01', INTERVAL 1 DAY) t(d)
    )
    SELECT w.location_id, w.date_day, w.average_temperature, w.average_humidity, w.average_windspeed, w.sum_precipitation,
           a.average_pm10, a.average_pm2_5, a.average_ozone, a.average_nitrogen_dioxide,
           h.temperature_2m_max, h.temperature_2m_min, h.precipitation_sum, h.windspeed_10m_max,
           md5(w.location_id || '-' || strftime(w.date_day, '%Y-%m-%d')) AS daily_weather_sk
    FROM daily_weather w
    LEFT JOIN daily_air_quality a USING (location_id, date_day)
    LEFT JOIN stg_historical h USING (location_id, date_day)
    LEFT JOIN (SELECT location_id FROM locations) l ON l.location_id = w.location_id
    LEFT JOIN dim_date c ON c.date_day = w.date_day
)
SELECT daily_weather_sk AS unique_field, count(*) AS n_records
FROM fct_daily_weather
WHERE daily_weather_sk IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
