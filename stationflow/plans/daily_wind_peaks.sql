-- Per station and UTC day: strongest gust and highest sustained speed.
-- with: _flat_records, _observations
SELECT station_id, CAST(to_timestamp(epoch - epoch % 86400) AT TIME ZONE 'UTC' AS DATE) AS obs_date,
       max(CASE WHEN NOT isnan(wind_gust) THEN wind_gust END) AS max_gust,
       max(CASE WHEN NOT isnan(wind_speed) THEN wind_speed END) AS max_speed,
       count(*) AS n_obs
FROM observations
GROUP BY 1, 2
