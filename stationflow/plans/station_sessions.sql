-- Sessions of reporting split by silences over thirty minutes.
-- with: _flat_records, _observations
, marked AS (
    SELECT station_id, epoch,
           CASE WHEN epoch - lag(epoch) OVER (PARTITION BY station_id ORDER BY epoch) <= 1800 THEN 0 ELSE 1 END AS new_session
    FROM observations
), numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY station_id ORDER BY epoch ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT station_id, min(epoch) AS session_start, max(epoch) AS session_end, count(*) AS n_obs
FROM numbered GROUP BY station_id, session
