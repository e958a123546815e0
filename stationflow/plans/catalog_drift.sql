-- Stations with an observation disagreeing with a catalog row of the same id.
-- with: _flat_records, _observations
SELECT o.station_id, count(DISTINCT o.epoch) AS n_obs
FROM observations o JOIN station_catalog c ON c.pwsId = o.station_id
WHERE (o.country IS NOT NULL AND c.countryCode IS NOT NULL AND o.country <> c.countryCode)
   OR (o.lat IS NOT NULL AND o.lon IS NOT NULL AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL
       AND (abs(CAST(o.lat AS DOUBLE) - c.latitude) > 0.01 OR abs(CAST(o.lon AS DOUBLE) - c.longitude) > 0.01))
GROUP BY o.station_id
