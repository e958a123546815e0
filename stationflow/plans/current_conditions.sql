-- Each exact city match with its station's latest poll reply that carries a first observation.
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
), matches AS (
    SELECT request_id, CAST(i AS INTEGER) AS position, query,
           json_extract_string(j, '$.location.pwsId[' || i || ']') AS pwsId,
           json_extract_string(j, '$.location.address[' || i || ']') AS address,
           json_extract_string(j, '$.location.city[' || i || ']') AS city
    FROM slots
), exact AS (
    SELECT * FROM matches WHERE city = query AND pwsId IS NOT NULL
), replies AS (
    SELECT station_id, requested_at, request_id, CAST(body AS JSON) AS b
    FROM poll_responses
    WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), usable AS (
    SELECT station_id, requested_at, request_id, json_extract(b, '$.observations[0]') AS o
    FROM replies
    WHERE json_type(b, '$.observations[0]') = 'OBJECT'
      AND NOT coalesce(list_bool_or(list_transform(CAST(json_extract(b, '$.observations[*]') AS JSON[]),
                                                   lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))), FALSE)
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY requested_at DESC, request_id DESC) AS r
    FROM usable
)
SELECT x.request_id, x.position, x.query, x.pwsId, x.address, l.requested_at,
       CASE json_type(l.o, '$.obsTimeUtc') WHEN 'VARCHAR' THEN json_extract_string(l.o, '$.obsTimeUtc')
            WHEN 'DOUBLE' THEN CAST(json_extract(l.o, '$.obsTimeUtc') AS VARCHAR)
            WHEN 'BIGINT' THEN CAST(json_extract(l.o, '$.obsTimeUtc') AS VARCHAR) END AS obs_time_utc,
       CASE WHEN json_type(l.o, '$.imperial.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(l.o, '$.imperial.temp') AS FLOAT)
            WHEN json_extract_string(l.o, '$.imperial.temp') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(l.o, '$.imperial.temp') AS FLOAT) END AS temp,
       CASE WHEN json_type(l.o, '$.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(l.o, '$.humidity') AS FLOAT)
            WHEN json_extract_string(l.o, '$.humidity') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(l.o, '$.humidity') AS FLOAT) END AS humidity,
       CASE WHEN json_type(l.o, '$.imperial.windSpeed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(l.o, '$.imperial.windSpeed') AS FLOAT)
            WHEN json_extract_string(l.o, '$.imperial.windSpeed') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(l.o, '$.imperial.windSpeed') AS FLOAT) END AS wind_speed
FROM exact x LEFT JOIN latest l ON l.station_id = x.pwsId AND l.r = 1
