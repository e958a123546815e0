-- Observations whose dew point exceeds the air temperature.
-- with: _flat_records, _observations
SELECT station_id, epoch, temp, dewpt
FROM observations
WHERE dewpt IS NOT NULL AND NOT isnan(dewpt) AND temp IS NOT NULL AND NOT isnan(temp) AND dewpt > temp
