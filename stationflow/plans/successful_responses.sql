-- Observation replies with status 200 whose body is one JSON object.
SELECT request_id, station_id, address, requested_at, body
FROM poll_responses
WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
