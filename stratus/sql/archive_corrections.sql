-- Archive days whose latest backfill differs from the kept earliest one.
WITH typed AS (
    SELECT location_id, date, CAST(ingested_at AS TIMESTAMPTZ) AS ts,
           CAST(temperature_2m_max AS DOUBLE) AS tmax, CAST(temperature_2m_min AS DOUBLE) AS tmin,
           CAST(precipitation_sum AS DOUBLE) AS psum, CAST(windspeed_10m_max AS DOUBLE) AS wmax
    FROM raw_historical
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY location_id, date ORDER BY ts ASC, tmax DESC NULLS LAST, tmin DESC NULLS LAST, psum DESC NULLS LAST, wmax DESC NULLS LAST) AS first_rank,
           row_number() OVER (PARTITION BY location_id, date ORDER BY ts DESC, tmax DESC NULLS LAST, tmin DESC NULLS LAST, psum DESC NULLS LAST, wmax DESC NULLS LAST) AS last_rank
    FROM typed
)
SELECT k.location_id, CAST(k.date AS DATE) AS date_day, k.ts AS first_ingested_at, l.ts AS last_ingested_at,
       k.tmax AS temperature_2m_max_kept, l.tmax AS temperature_2m_max_latest,
       k.tmin AS temperature_2m_min_kept, l.tmin AS temperature_2m_min_latest,
       k.psum AS precipitation_sum_kept, l.psum AS precipitation_sum_latest,
       k.wmax AS windspeed_10m_max_kept, l.wmax AS windspeed_10m_max_latest
FROM ranked k
JOIN ranked l ON k.location_id = l.location_id AND k.date = l.date
WHERE k.first_rank = 1 AND l.last_rank = 1
  AND (k.tmax IS DISTINCT FROM l.tmax OR k.tmin IS DISTINCT FROM l.tmin
       OR k.psum IS DISTINCT FROM l.psum OR k.wmax IS DISTINCT FROM l.wmax)
