-- Per topic: empty, corrupt, non-object and odd-shaped records.
-- with: _flat_records, _record_checks
SELECT topic, count(*) AS n_records,
       count(*) FILTER (WHERE is_empty) AS n_empty,
       count(*) FILTER (WHERE is_corrupt) AS n_corrupt,
       count(*) FILTER (WHERE NOT is_empty AND NOT is_object) AS n_not_object,
       count(*) FILTER (WHERE is_object AND o IS NULL) AS n_without_observation,
       count(*) FILTER (WHERE n_observations > 1) AS n_multi_observation,
       count(DISTINCT value) AS n_distinct_values
FROM checked
GROUP BY topic
