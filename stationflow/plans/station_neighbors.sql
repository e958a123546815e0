-- Pairs of distinct ids with catalog points within 5 km (great circle, radius 6371 km).
WITH pts AS (
    SELECT DISTINCT pwsId, latitude, longitude FROM station_catalog
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
    SELECT a.pwsId AS station_a, b.pwsId AS station_b,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS d
    FROM pts a JOIN pts b ON a.pwsId < b.pwsId
)
SELECT station_a, station_b, min(d) AS distance_km FROM pairs WHERE d <= 5.0 GROUP BY station_a, station_b
