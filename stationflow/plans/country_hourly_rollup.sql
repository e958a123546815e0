-- Counts and mean temperature by (country, UTC hour), by country and overall.
-- with: _flat_records, _observations
, rows_ AS (
    SELECT country, to_timestamp(epoch - epoch % 3600) AS hour_start, station_id,
           CASE WHEN NOT isnan(temp) THEN CAST(temp AS DOUBLE) END AS t
    FROM observations
)
SELECT CAST(2 - grouping(country) - grouping(hour_start) AS INTEGER) AS level, country, hour_start,
       count(*) AS n_obs, count(DISTINCT station_id) AS n_stations, avg(t) AS avg_temp
FROM rows_
GROUP BY ROLLUP (country, hour_start)
