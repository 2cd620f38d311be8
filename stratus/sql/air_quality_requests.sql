-- One hourly pollutant request per location row, no horizon.
SELECT location_id,
       'air-quality' AS endpoint,
       map_from_entries(list_filter([
        {'k': 'latitude', 'v': lat},
        {'k': 'longitude', 'v': lon},
        {'k': 'timezone', 'v': timezone},
        {'k': 'hourly', 'v': 'pm10,pm2_5,ozone,nitrogen_dioxide'}
       ], lambda x: x.v IS NOT NULL)) AS params
FROM locations
