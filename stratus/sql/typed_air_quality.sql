-- Every bronze air-quality row cast to silver types.
SELECT location_id,
       CAST(pm10 AS DOUBLE) AS pm10,
       CAST(pm2_5 AS DOUBLE) AS pm2_5,
       CAST(ozone AS DOUBLE) AS ozone,
       CAST(nitrogen_dioxide AS DOUBLE) AS nitrogen_dioxide,
       CAST(measured_at AS TIMESTAMP) AS measured_at,
       CAST(ingested_at AS TIMESTAMPTZ) AS ingested_at
FROM raw_air_quality
