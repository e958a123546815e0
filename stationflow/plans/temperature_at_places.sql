-- Mean temperature of the five nearest other stations on 2024-03-01 at each catalog location, all pairs compared.
-- with: _flat_records, _observations
, latest AS (
    SELECT station_id, CAST(arg_max(temp, epoch) AS DOUBLE) AS temp, CAST(arg_max(lat, epoch) AS DOUBLE) AS lat,
           CAST(arg_max(lon, epoch) AS DOUBLE) AS lon
    FROM observations
    WHERE isfinite(temp) AND isfinite(lat) AND isfinite(lon) AND epoch BETWEEN 1709251200 - 86400 AND 1709251200
    GROUP BY station_id
), places AS (
    SELECT DISTINCT pwsId, latitude, longitude FROM station_catalog WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
    SELECT p.*, s.station_id, s.temp, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - longitude) / 2), 2)))) AS km
    FROM places p JOIN latest s ON s.station_id IS DISTINCT FROM p.pwsId
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pwsId, latitude, longitude ORDER BY km, station_id) AS place FROM pairs
), best AS (
    SELECT pwsId, latitude, longitude, list(station_id ORDER BY place) AS stations, max(km) AS farthest_km, avg(temp) AS temp
    FROM ranked WHERE place <= 5 GROUP BY ALL
)
SELECT p.pwsId, p.latitude, p.longitude, coalesce(b.stations, []) AS stations, b.farthest_km, b.temp
FROM places p LEFT JOIN best b USING (pwsId, latitude, longitude)
