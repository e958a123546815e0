-- Per station, its observation with the greatest epoch.
-- with: _flat_records, _observations
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY epoch DESC) AS r FROM observations
)
SELECT station_id, epoch, "timestamp", country, city, temp, humidity, pressure, wind_speed, wind_gust, precip_total
FROM ranked WHERE r = 1
