-- Per station and local day: the greatest running precipitation total.
-- with: _flat_records, _observations
SELECT station_id,
       CASE WHEN strpos(obs_time_local, ' ') > 0 THEN substr(obs_time_local, 1, strpos(obs_time_local, ' ') - 1)
            ELSE obs_time_local END AS local_date,
       max(CASE WHEN NOT isnan(precip_total) THEN precip_total END) AS precip_in,
       count(*) AS n_obs
FROM observations
WHERE obs_time_local IS NOT NULL
GROUP BY 1, 2
