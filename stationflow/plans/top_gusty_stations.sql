-- The ten stations with the strongest gust in each country.
-- with: _flat_records, _observations
, per_station AS (
    SELECT country, station_id, max(wind_gust) AS max_gust
    FROM observations WHERE wind_gust IS NOT NULL AND NOT isnan(wind_gust)
    GROUP BY country, station_id
), ranked AS (
    SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY max_gust DESC, station_id) AS INTEGER) AS rank,
           station_id, max_gust
    FROM per_station
)
SELECT * FROM ranked WHERE rank <= 10
