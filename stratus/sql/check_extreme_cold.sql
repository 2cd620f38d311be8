-- Kept archive rows whose daily minimum is below -100 degrees.
WITH stg_historical AS (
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
SELECT * FROM stg_historical WHERE temperature_2m_min < -100
