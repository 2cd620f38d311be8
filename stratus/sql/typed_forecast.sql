-- Every bronze forecast row cast to silver types.
SELECT location_id,
       CAST(forecast_time AS TIMESTAMP) AS forecast_time,
       CAST(temperature_2m AS DOUBLE) AS temperature_2m,
       CAST(precipitation AS DOUBLE) AS precipitation,
       CAST(windspeed_10m AS DOUBLE) AS windspeed_10m,
       CAST(trunc(CAST(relativehumidity_2m AS DOUBLE)) AS INTEGER) AS relative_humidity,
       CAST(ingested_at AS TIMESTAMPTZ) AS ingested_at
FROM raw_forecast
