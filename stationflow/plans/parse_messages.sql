-- Each record's parse flags: corrupt, observation count and city.
-- with: _flat_records, _record_checks
SELECT c.topic, c."partition", c."offset", c."timestamp", c.is_corrupt, c.n_observations,
       c.n_observations > 1 AS has_second_observation, f.city
FROM checked c JOIN flat f USING (topic, "partition", "offset")
