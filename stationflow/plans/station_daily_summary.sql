-- Per station and UTC day: the day's weather at a glance.
-- with: _flat_records, _observations
SELECT station_id, CAST(to_timestamp(epoch - epoch % 86400) AT TIME ZONE 'UTC' AS DATE) AS obs_date,
       count(*) AS n_obs,
       min(CASE WHEN NOT isnan(temp) THEN temp END) AS min_temp,
       max(CASE WHEN NOT isnan(temp) THEN temp END) AS max_temp,
       avg(CASE WHEN NOT isnan(temp) THEN CAST(temp AS DOUBLE) END) AS avg_temp,
       avg(CASE WHEN NOT isnan(humidity) THEN CAST(humidity AS DOUBLE) END) AS avg_humidity,
       max(CASE WHEN NOT isnan(wind_gust) THEN wind_gust END) AS max_gust,
       max(CASE WHEN NOT isnan(precip_total) THEN precip_total END) AS max_precip_total,
       count(*) FILTER (WHERE qc_status = -1) / count(*) AS fail_share
FROM observations
GROUP BY 1, 2
