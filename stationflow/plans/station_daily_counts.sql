-- Per station and UTC day: raw records and distinct observation times.
-- with: _flat_records
SELECT station_id, CAST(to_timestamp(epoch - epoch % 86400) AT TIME ZONE 'UTC' AS DATE) AS obs_date,
       count(*) AS n_records, count(DISTINCT epoch) AS n_obs
FROM flat
WHERE station_id IS NOT NULL AND epoch IS NOT NULL
GROUP BY 1, 2
