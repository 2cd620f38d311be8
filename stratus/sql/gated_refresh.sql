-- The refresh report: silver checks, then gold checks only when every silver check passes.
WITH silver AS (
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
    counts AS (
        SELECT 1 AS ord, 'stg_air_quality' AS table_name, 'air_quality_sk' AS column_name, 'unique' AS check_name,
               (SELECT count(*) FROM (SELECT air_quality_sk FROM stg_air_quality WHERE air_quality_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
        UNION ALL SELECT 2, 'stg_air_quality', 'air_quality_sk', 'not_null', (SELECT count(*) FROM stg_air_quality WHERE air_quality_sk IS NULL)
        UNION ALL SELECT 3, 'stg_air_quality', 'pm10', 'between', (SELECT count(*) FROM stg_air_quality WHERE pm10 IS NOT NULL AND NOT (pm10 BETWEEN 0 AND 500))
        UNION ALL SELECT 4, 'stg_air_quality', 'pm2_5', 'between', (SELECT count(*) FROM stg_air_quality WHERE pm2_5 IS NOT NULL AND NOT (pm2_5 BETWEEN 0 AND 500))
        UNION ALL SELECT 5, 'stg_air_quality', 'pm2_5', 'non_negative', (SELECT count(*) FROM stg_air_quality WHERE pm2_5 < 0)
        UNION ALL SELECT 6, 'stg_air_quality', 'location_id', 'relationships', (SELECT count(*) FROM stg_air_quality s WHERE s.location_id IS NOT NULL AND s.location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL))
        UNION ALL SELECT 7, 'stg_forecast', 'forecast_sk', 'unique', (SELECT count(*) FROM (SELECT forecast_sk FROM stg_forecast WHERE forecast_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
        UNION ALL SELECT 8, 'stg_forecast', 'forecast_sk', 'not_null', (SELECT count(*) FROM stg_forecast WHERE forecast_sk IS NULL)
        UNION ALL SELECT 9, 'stg_forecast', 'temperature_2m', 'between', (SELECT count(*) FROM stg_forecast WHERE temperature_2m IS NOT NULL AND NOT (temperature_2m BETWEEN -70 AND 60))
        UNION ALL SELECT 10, 'stg_forecast', 'location_id', 'relationships', (SELECT count(*) FROM stg_forecast s WHERE s.location_id IS NOT NULL AND s.location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL))
        UNION ALL SELECT 11, 'stg_historical', 'historical_sk', 'unique', (SELECT count(*) FROM (SELECT historical_sk FROM stg_historical WHERE historical_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
        UNION ALL SELECT 12, 'stg_historical', 'historical_sk', 'not_null', (SELECT count(*) FROM stg_historical WHERE historical_sk IS NULL)
        UNION ALL SELECT 13, 'stg_historical', 'location_id', 'not_null', (SELECT count(*) FROM stg_historical WHERE location_id IS NULL)
        UNION ALL SELECT 14, 'stg_historical', 'location_id', 'relationships', (SELECT count(*) FROM stg_historical s WHERE s.location_id IS NOT NULL AND s.location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL))
        UNION ALL SELECT 15, 'stg_historical', 'temperature_2m_min', 'extreme_cold', (SELECT count(*) FROM stg_historical WHERE temperature_2m_min < -100)
    )
    SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
           CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
    FROM counts
),
gold AS (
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
    ),
    dim_date AS (
        SELECT CAST(d AS DATE) AS date_day
        FROM range(DATE '2020-01-01', DATE '2027-07-01', INTERVAL 1 DAY) t(d)
    ),
    counts AS (
        SELECT 'daily_weather_sk' AS column_name, 'unique' AS check_name,
               (SELECT count(*) FROM (SELECT daily_weather_sk FROM fct_daily_weather WHERE daily_weather_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
        UNION ALL SELECT 'daily_weather_sk', 'not_null', (SELECT count(*) FROM fct_daily_weather WHERE daily_weather_sk IS NULL)
        UNION ALL SELECT 'location_id', 'not_null', (SELECT count(*) FROM fct_daily_weather WHERE location_id IS NULL)
        UNION ALL SELECT 'location_id', 'relationships', (SELECT count(*) FROM fct_daily_weather f WHERE f.location_id IS NOT NULL AND f.location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL))
        UNION ALL SELECT 'date_day', 'not_null', (SELECT count(*) FROM fct_daily_weather WHERE date_day IS NULL)
        UNION ALL SELECT 'date_day', 'relationships', (SELECT count(*) FROM fct_daily_weather f WHERE f.date_day IS NOT NULL AND f.date_day NOT IN (SELECT date_day FROM dim_date))
        UNION ALL SELECT 'average_temperature', 'between', (SELECT count(*) FROM fct_daily_weather WHERE average_temperature IS NOT NULL AND NOT (average_temperature BETWEEN -50 AND 50))
    )
    SELECT 'fct_daily_weather' AS table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
           CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
    FROM counts
),
gate AS (SELECT count(*) FILTER (WHERE status <> 'pass') = 0 AS open FROM silver)
SELECT 'silver' AS layer, table_name, column_name, check_name, failures, status FROM silver
UNION ALL
SELECT 'gold', table_name, column_name, check_name,
       CASE WHEN (SELECT open FROM gate) THEN failures END,
       CASE WHEN (SELECT open FROM gate) THEN status ELSE 'not_run' END
FROM gold
