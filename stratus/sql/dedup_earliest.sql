-- Earliest loaded bronze version of every archive day, ties to the greatest texts.
WITH ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY location_id, date) AS versions,
           row_number() OVER (
               PARTITION BY location_id, date
               ORDER BY CAST(ingested_at AS TIMESTAMPTZ) ASC,
                        temperature_2m_max DESC NULLS LAST, temperature_2m_min DESC NULLS LAST,
                        precipitation_sum DESC NULLS LAST, windspeed_10m_max DESC NULLS LAST,
                        ingested_at DESC) AS rn
    FROM raw_historical
)
SELECT date, temperature_2m_max, temperature_2m_min, precipitation_sum, windspeed_10m_max,
       location_id, ingested_at, versions
FROM ranked
WHERE rn = 1
