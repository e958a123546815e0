-- The catalog rows discovered: exact city matches with an id, in catalog column order.
WITH ok AS (
    SELECT request_id, query, CAST(body AS JSON) AS j
    FROM search_responses
    WHERE status = 200 AND json_valid(body)
      AND json_type(CAST(body AS JSON)) = 'OBJECT'
      AND json_type(CAST(body AS JSON), '$.location') = 'OBJECT'
), sized AS (
    SELECT *, greatest(
        coalesce(json_array_length(j, '$.location.pwsId'), 0),
        coalesce(json_array_length(j, '$.location.longitude'), 0),
        coalesce(json_array_length(j, '$.location.latitude'), 0),
        coalesce(json_array_length(j, '$.location.countryCode'), 0),
        coalesce(json_array_length(j, '$.location.country'), 0),
        coalesce(json_array_length(j, '$.location.locId'), 0),
        coalesce(json_array_length(j, '$.location.address'), 0),
        coalesce(json_array_length(j, '$.location.city'), 0)) AS n
    FROM ok
), slots AS (
    SELECT request_id, query, j, unnest(range(CAST(n AS BIGINT))) AS i FROM sized
), candidates AS (
    SELECT request_id, query, CAST(i AS INTEGER) AS position,
           json_extract_string(j, '$.location.pwsId[' || i || ']') AS pwsId,
           CAST(json_extract(j, '$.location.longitude[' || i || ']') AS DOUBLE) AS longitude,
           CAST(json_extract(j, '$.location.latitude[' || i || ']') AS DOUBLE) AS latitude,
           json_extract_string(j, '$.location.countryCode[' || i || ']') AS countryCode,
           json_extract_string(j, '$.location.country[' || i || ']') AS country,
           json_extract_string(j, '$.location.locId[' || i || ']') AS locId,
           json_extract_string(j, '$.location.address[' || i || ']') AS address,
           json_extract_string(j, '$.location.city[' || i || ']') AS city
    FROM slots
)
SELECT pwsId, longitude, latitude, countryCode, country, locId, address, city
FROM candidates WHERE city = query AND pwsId IS NOT NULL
