-- Per station and local day: temperature extremes and the earliest epoch of the maximum.
-- with: _flat_records, _observations
, rows_ AS (
    SELECT station_id, epoch, temp,
           CASE WHEN strpos(obs_time_local, ' ') > 0 THEN substr(obs_time_local, 1, strpos(obs_time_local, ' ') - 1)
                ELSE obs_time_local END AS local_date
    FROM observations
    WHERE temp IS NOT NULL AND NOT isnan(temp) AND obs_time_local IS NOT NULL
), days AS (
    SELECT station_id, local_date, min(temp) AS min_temp, max(temp) AS max_temp, count(*) AS n_obs
    FROM rows_ GROUP BY station_id, local_date
)
SELECT d.station_id, d.local_date, d.min_temp, d.max_temp,
       (SELECT min(r.epoch) FROM rows_ r WHERE r.station_id = d.station_id AND r.local_date = d.local_date
                                          AND r.temp = d.max_temp) AS max_temp_epoch,
       d.n_obs
FROM days d
