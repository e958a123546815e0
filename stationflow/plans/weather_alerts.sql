-- Longest runs of readings that are a danger, per station and rule.
-- with: _flat_records, _observations
, levels AS (
    SELECT station_id, epoch, 'frost' AS rule, temp AS reading, temp <= 32 AS met FROM observations
    UNION ALL SELECT station_id, epoch, 'heat', heat_index, heat_index >= 80 FROM observations
    UNION ALL SELECT station_id, epoch, 'gale', wind_gust, wind_gust >= 39 FROM observations
), readings AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, rule ORDER BY epoch)
              - row_number() OVER (PARTITION BY station_id, rule, met ORDER BY epoch) AS run,
           lead(epoch) OVER (PARTITION BY station_id, rule ORDER BY epoch) AS next_epoch
    FROM levels WHERE reading IS NOT NULL AND NOT isnan(reading)
)
SELECT station_id, rule, min(epoch) AS started, nullif(arg_max(coalesce(next_epoch, -1), epoch), -1) AS ended, count(*) AS n_obs,
       CASE WHEN rule = 'frost' THEN min(reading) ELSE max(reading) END AS peak
FROM readings WHERE met GROUP BY station_id, rule, run
