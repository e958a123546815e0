-- Observations more than four population deviations from their station's mean temperature.
-- with: _flat_records, _observations
, rows_ AS (
    SELECT station_id, epoch, temp FROM observations WHERE temp IS NOT NULL AND NOT isnan(temp)
), stats AS (
    SELECT station_id, avg(CAST(temp AS DOUBLE)) AS station_mean, stddev_pop(CAST(temp AS DOUBLE)) AS station_sd
    FROM rows_ GROUP BY station_id HAVING count(*) >= 30 AND stddev_pop(CAST(temp AS DOUBLE)) > 0
)
SELECT r.station_id, r.epoch, r.temp, s.station_mean, s.station_sd,
       (CAST(r.temp AS DOUBLE) - s.station_mean) / s.station_sd AS z
FROM rows_ r JOIN stats s USING (station_id)
WHERE abs((CAST(r.temp AS DOUBLE) - s.station_mean) / s.station_sd) > 4
