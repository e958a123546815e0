-- Readings on an even ten-minute grid, on straight lines between readings at most three hours apart.
-- with: _flat_records, _observations
, readings AS (
    SELECT station_id, epoch, 'temp' AS name, CAST(temp AS DOUBLE) AS v FROM observations WHERE isfinite(temp)
    UNION ALL SELECT station_id, epoch, 'humidity', CAST(humidity AS DOUBLE) FROM observations WHERE isfinite(humidity)
    UNION ALL SELECT station_id, epoch, 'pressure', CAST(pressure AS DOUBLE) FROM observations WHERE isfinite(pressure)
), pairs AS (
    SELECT *, lead(epoch) OVER w AS next_epoch, lead(v) OVER w AS next_v
    FROM readings WINDOW w AS (PARTITION BY station_id, name ORDER BY epoch)
), spans AS (
    SELECT *, unnest(generate_series(((epoch + 599) // 600) * 600,
                                     CASE WHEN next_epoch - epoch <= 10800 THEN next_epoch - 1 ELSE epoch END, 600)) AS g
    FROM pairs
)
SELECT station_id, g AS epoch,
       max(CASE WHEN g = epoch THEN v ELSE v + (next_v - v) * ((g - epoch) / (next_epoch - epoch)) END) FILTER (name = 'temp') AS temp,
       max(CASE WHEN g = epoch THEN v ELSE v + (next_v - v) * ((g - epoch) / (next_epoch - epoch)) END) FILTER (name = 'humidity') AS humidity,
       max(CASE WHEN g = epoch THEN v ELSE v + (next_v - v) * ((g - epoch) / (next_epoch - epoch)) END) FILTER (name = 'pressure') AS pressure
FROM spans GROUP BY station_id, g
