-- Shared definitions: one row per (station_id, epoch), the earliest arrival.
, dedupe_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, epoch
                                 ORDER BY "timestamp", topic, "partition", "offset") AS rn,
              count(*) OVER (PARTITION BY station_id, epoch) AS n_copies
    FROM flat
    WHERE station_id IS NOT NULL AND epoch IS NOT NULL
), observations AS (
    SELECT * EXCLUDE (rn) FROM dedupe_ranked WHERE rn = 1
)
