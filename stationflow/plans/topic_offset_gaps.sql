-- Records held and offsets missing per topic partition of the recording.
SELECT topic, "partition", count(*) AS n_records, count(DISTINCT "offset") AS n_offsets,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing
FROM weather_messages
GROUP BY topic, "partition"
