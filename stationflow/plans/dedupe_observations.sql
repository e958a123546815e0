-- One row per (station_id, epoch): the earliest arrival, with the number of copies.
-- with: _flat_records, _observations
SELECT station_id, epoch, topic, "partition", "offset", "timestamp", obs_time_local, country, city,
       lat, lon, qc_status, temp, heat_index, dewpt, humidity, pressure, wind_speed, wind_gust,
       precip_total, n_copies
FROM observations
