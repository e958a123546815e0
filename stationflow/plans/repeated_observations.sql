-- Observations received more than once.
-- with: _flat_records
SELECT station_id, epoch, count(*) AS n_records, count(DISTINCT topic) AS n_topics,
       count(DISTINCT value) AS n_distinct_values, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM flat
WHERE station_id IS NOT NULL AND epoch IS NOT NULL
GROUP BY station_id, epoch
HAVING count(*) >= 2
