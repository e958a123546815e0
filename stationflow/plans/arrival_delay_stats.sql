-- Per station and UTC day: broker arrival delays.
-- with: _flat_records, _observations
, rows_ AS (
    SELECT station_id, CAST(to_timestamp(epoch - epoch % 86400) AT TIME ZONE 'UTC' AS DATE) AS obs_date,
           CAST(floor((epoch_us("timestamp") - epoch * 1000000) / 1000000.0) AS BIGINT) AS delay
    FROM observations
)
SELECT station_id, obs_date, count(*) AS n_obs, count(*) FILTER (WHERE delay > 3600) AS n_late,
       count(*) FILTER (WHERE delay < 0) AS n_ahead, max(delay) AS max_delay_s, min(delay) AS min_delay_s
FROM rows_
GROUP BY station_id, obs_date
