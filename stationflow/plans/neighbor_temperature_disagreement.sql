-- Neighbouring stations whose same-hour mean temperatures differ by more than 10 °F.
-- with: _flat_records, _observations
, pts AS (
    SELECT DISTINCT pwsId, latitude, longitude FROM station_catalog
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
    SELECT station_a, station_b, min(d) AS distance_km FROM (
        SELECT a.pwsId AS station_a, b.pwsId AS station_b,
               2 * 6371.0 * asin(sqrt(least(1.0,
                   pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
                   + cos(radians(a.latitude)) * cos(radians(b.latitude))
                     * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS d
        FROM pts a JOIN pts b ON a.pwsId < b.pwsId) x
    WHERE d <= 5.0 GROUP BY station_a, station_b
), hourly AS (
    SELECT station_id, to_timestamp(epoch - epoch % 3600) AS hour_start, avg(CAST(temp AS DOUBLE)) AS mean_temp
    FROM observations WHERE temp IS NOT NULL AND NOT isnan(temp)
    GROUP BY 1, 2
)
SELECT p.station_a, p.station_b, p.distance_km, ha.hour_start, ha.mean_temp AS temp_a, hb.mean_temp AS temp_b,
       abs(ha.mean_temp - hb.mean_temp) AS diff
FROM pairs p JOIN hourly ha ON ha.station_id = p.station_a
JOIN hourly hb ON hb.station_id = p.station_b AND hb.hour_start = ha.hour_start
WHERE abs(ha.mean_temp - hb.mean_temp) > 10.0
