-- One daily archive request per location row for 2020-01-01 to 2026-01-01.
SELECT location_id,
       'archive' AS endpoint,
       map_from_entries(list_filter([
        {'k': 'latitude', 'v': lat},
        {'k': 'longitude', 'v': lon},
        {'k': 'timezone', 'v': timezone},
        {'k': 'daily', 'v': 'temperature_2m_max,temperature_2m_min,precipitation_sum,windspeed_10m_max'},
        {'k': 'start_date', 'v': '2020-01-01'},
        {'k': 'end_date', 'v': '2026-01-01'}
       ], lambda x: x.v IS NOT NULL)) AS params
FROM locations
