-- Silences longer than an hour between consecutive observations of a station.
-- with: _flat_records, _observations
, ordered AS (
    SELECT station_id, epoch AS gap_start, lead(epoch) OVER (PARTITION BY station_id ORDER BY epoch) AS gap_end
    FROM observations
)
SELECT station_id, gap_start, gap_end, gap_end - gap_start AS gap_s_actual
FROM ordered WHERE gap_end - gap_start > 3600
