-- Outcome of every recorded observation request.
SELECT request_id, station_id, status, error,
       CASE WHEN status IS NULL THEN 'transport_error'
            WHEN status = 200 THEN 'data'
            WHEN status = 204 THEN 'no_content'
            ELSE 'failure' END AS outcome
FROM poll_responses
