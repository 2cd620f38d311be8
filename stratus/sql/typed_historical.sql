-- Every bronze archive row cast to silver types.
SELECT location_id,
       CAST(temperature_2m_max AS DOUBLE) AS temperature_2m_max,
       CAST(temperature_2m_min AS DOUBLE) AS temperature_2m_min,
       CAST(precipitation_sum AS DOUBLE) AS precipitation_sum,
       CAST(windspeed_10m_max AS DOUBLE) AS windspeed_10m_max,
       CAST(ingested_at AS TIMESTAMPTZ) AS ingested_at,
       CAST(date AS DATE) AS date_day
FROM raw_historical
