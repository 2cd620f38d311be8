-- The location seed with numeric coordinates.
SELECT location_id, name, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon, country, timezone
FROM locations
