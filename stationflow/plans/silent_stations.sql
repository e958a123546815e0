-- Catalog ids that never report.
-- with: _flat_records, _observations
SELECT pwsId, count(*) AS n_catalog_rows
FROM station_catalog
WHERE pwsId NOT IN (SELECT station_id FROM observations)
GROUP BY pwsId
