-- The Celsius temperature table in its legacy layout: heat index is the Fahrenheit temperature.
-- with: _flat_records
SELECT station_id, city, obs_time_utc_text AS obs_time_utc, obs_time_local,
       round((CAST(temp AS DOUBLE) - 32) * 5 / 9) + 0.0 AS temp,
       CAST(temp AS DOUBLE) AS heat_index, country, "timestamp"
FROM flat WHERE topic = 'temperature'
