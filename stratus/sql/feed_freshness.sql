-- Latest fetch instant of each feed per registered site.
SELECT l.location_id,
       (SELECT max(CAST(ingested_at AS TIMESTAMPTZ)) FROM raw_forecast r WHERE r.location_id = l.location_id) AS last_forecast,
       (SELECT max(CAST(ingested_at AS TIMESTAMPTZ)) FROM raw_air_quality r WHERE r.location_id = l.location_id) AS last_air_quality,
       (SELECT max(CAST(ingested_at AS TIMESTAMPTZ)) FROM raw_historical r WHERE r.location_id = l.location_id) AS last_archive
FROM (SELECT DISTINCT location_id FROM locations) l
