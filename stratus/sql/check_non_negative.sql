-- Current air-quality rows with negative PM2.5.
WITH stg_air_quality AS (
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
)
SELECT air_quality_sk, pm2_5 AS negative_field FROM stg_air_quality WHERE pm2_5 < 0
