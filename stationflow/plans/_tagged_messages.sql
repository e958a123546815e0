-- Shared definitions: successful poll replies tagged with the polled address as city.
tagged AS (
    SELECT request_id, station_id, address AS city,
           CASE WHEN len(json_keys(CAST(body AS JSON))) = 0
                THEN '{"city": ' || coalesce(CAST(to_json(address) AS VARCHAR), 'null') || '}'
                WHEN list_contains(json_keys(CAST(body AS JSON)), 'city')
                THEN CAST(json_merge_patch(body, json_object('city', address)) AS VARCHAR)
                ELSE substr(rtrim(body, E' \t\r\n'), 1, length(rtrim(body, E' \t\r\n')) - 1)
                     || ', "city": ' || coalesce(CAST(to_json(address) AS VARCHAR), 'null') || '}'
           END AS message
    FROM poll_responses
    WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
)
