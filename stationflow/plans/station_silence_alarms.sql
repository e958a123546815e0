-- Times in which a station sent no new observation for more than a day, as of the latest broker time.
-- with: _flat_records, _observations
, heard AS (
    SELECT station_id, "timestamp" AS t,
           lead("timestamp") OVER (PARTITION BY station_id ORDER BY "timestamp") AS next_t
    FROM observations
)
SELECT station_id, t AS last_heard, t + INTERVAL 86400 SECOND AS opened, next_t AS closed
FROM heard
WHERE coalesce(next_t, (SELECT max("timestamp") FROM weather_messages)) > t + INTERVAL 86400 SECOND
