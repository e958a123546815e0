-- Per catalog country code: ids listed, ids reporting and their observations.
-- with: _flat_records, _observations
, ids AS (
    SELECT DISTINCT countryCode, pwsId FROM station_catalog
), per_station AS (
    SELECT station_id, count(*) AS n FROM observations GROUP BY station_id
)
SELECT i.countryCode, count(*) AS n_catalog, count(p.n) AS n_reporting, coalesce(sum(p.n), 0)::BIGINT AS n_obs
FROM ids i LEFT JOIN per_station p ON p.station_id = i.pwsId
GROUP BY i.countryCode
