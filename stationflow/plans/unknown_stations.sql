-- Reporting station ids missing from the catalog.
-- with: _flat_records, _observations
SELECT station_id, count(*) AS n_obs, min(epoch) AS first_epoch, max(epoch) AS last_epoch
FROM observations
WHERE station_id NOT IN (SELECT pwsId FROM station_catalog)
GROUP BY station_id
