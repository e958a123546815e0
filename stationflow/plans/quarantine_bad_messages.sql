-- Records that cannot be used as observations, with the first reason that applies.
-- with: _flat_records, _record_checks
, reasons AS (
    SELECT c.topic, c."partition", c."offset", c."timestamp", c.value,
           CASE WHEN c.is_empty THEN 'empty' WHEN NOT c.is_object THEN 'not_object'
                WHEN c.is_corrupt THEN 'malformed' WHEN c.o IS NULL THEN 'no_observation'
                WHEN f.station_id IS NULL THEN 'no_station' WHEN f.epoch IS NULL THEN 'no_time' END AS reason
    FROM checked c JOIN flat f USING (topic, "partition", "offset")
)
SELECT topic, "partition", "offset", "timestamp", reason, value FROM reasons WHERE reason IS NOT NULL
