-- One seven-day hourly forecast request per location row.
SELECT location_id,
       'forecast' AS endpoint,
       map_from_entries(list_filter([
        {'k': 'latitude', 'v': lat},
        {'k': 'longitude', 'v': lon},
        {'k': 'timezone', 'v': timezone},
        {'k': 'hourly', 'v': 'temperature_2m,precipitation,windspeed_10m,relativehumidity_2m'},
        {'k': 'forecast_days', 'v': '7'}
       ], lambda x: x.v IS NOT NULL)) AS params
FROM locations
