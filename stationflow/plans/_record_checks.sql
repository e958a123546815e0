-- Shared definitions: per record the empty, object, corrupt and observation-count checks.
, checked AS (
    SELECT *,
           coalesce(octet_length(value) = 0, TRUE) AS is_empty,
           j IS NOT NULL AS is_object,
           CASE WHEN json_type(j, '$.observations') = 'ARRAY' AND NOT bad_array
                THEN CAST(json_array_length(j, '$.observations') AS INTEGER) END AS n_observations,
           NOT coalesce(octet_length(value) = 0, TRUE) AND (
               j IS NULL OR bad_array
               OR coalesce(json_type(j, '$.city') IN ('OBJECT', 'ARRAY'), FALSE)
               OR coalesce(json_type(j, '$.observations') NOT IN ('ARRAY', 'NULL'), FALSE)
               OR coalesce(list_bool_or(list_transform(
                    CAST(json_extract(j, '$.observations[*]') AS JSON[]),
                    lambda e: json_type(e) = 'OBJECT' AND (
                    coalesce(json_type(e, '$.stationID') IN ('OBJECT', 'ARRAY'), FALSE)
                    OR coalesce(json_type(e, '$.obsTimeUtc') IN ('OBJECT', 'ARRAY'), FALSE)
                    OR coalesce(json_type(e, '$.obsTimeLocal') IN ('OBJECT', 'ARRAY'), FALSE)
                    OR coalesce(json_type(e, '$.neighborhood') IN ('OBJECT', 'ARRAY'), FALSE)
                    OR coalesce(json_type(e, '$.softwareType') IN ('OBJECT', 'ARRAY'), FALSE)
                    OR coalesce(json_type(e, '$.country') IN ('OBJECT', 'ARRAY'), FALSE)
                    OR coalesce(json_type(e, '$.solarRadiation') IN ('OBJECT', 'ARRAY'), FALSE)
                    OR coalesce(json_type(e, '$.realtimeFrequency') IN ('OBJECT', 'ARRAY'), FALSE)
                    OR coalesce(json_type(e, '$.uv') IN ('OBJECT', 'ARRAY'), FALSE)
                    OR coalesce(json_type(e, '$.lon') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(e, '$.lon') = 'VARCHAR' AND json_extract_string(e, '$.lon') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(e, '$.lat') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(e, '$.lat') = 'VARCHAR' AND json_extract_string(e, '$.lat') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(e, '$.windir') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(e, '$.windir') = 'VARCHAR' AND json_extract_string(e, '$.windir') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(e, '$.winddir') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(e, '$.winddir') = 'VARCHAR' AND json_extract_string(e, '$.winddir') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(e, '$.humidity') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(e, '$.humidity') = 'VARCHAR' AND json_extract_string(e, '$.humidity') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(e, '$.epoch') IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'VARCHAR', 'DOUBLE'), FALSE)
                    OR coalesce(json_type(e, '$.qcStatus') IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'VARCHAR', 'DOUBLE'), FALSE)
                    OR coalesce(json_type(e, '$.imperial') NOT IN ('OBJECT', 'NULL'), FALSE)
                    OR coalesce(json_type(json_extract(e, '$.imperial'), '$.temp') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(json_extract(e, '$.imperial'), '$.temp') = 'VARCHAR' AND json_extract_string(json_extract(e, '$.imperial'), '$.temp') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(json_extract(e, '$.imperial'), '$.heatIndex') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(json_extract(e, '$.imperial'), '$.heatIndex') = 'VARCHAR' AND json_extract_string(json_extract(e, '$.imperial'), '$.heatIndex') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(json_extract(e, '$.imperial'), '$.dewpt') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(json_extract(e, '$.imperial'), '$.dewpt') = 'VARCHAR' AND json_extract_string(json_extract(e, '$.imperial'), '$.dewpt') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(json_extract(e, '$.imperial'), '$.windChill') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(json_extract(e, '$.imperial'), '$.windChill') = 'VARCHAR' AND json_extract_string(json_extract(e, '$.imperial'), '$.windChill') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(json_extract(e, '$.imperial'), '$.windSpeed') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(json_extract(e, '$.imperial'), '$.windSpeed') = 'VARCHAR' AND json_extract_string(json_extract(e, '$.imperial'), '$.windSpeed') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(json_extract(e, '$.imperial'), '$.windGust') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(json_extract(e, '$.imperial'), '$.windGust') = 'VARCHAR' AND json_extract_string(json_extract(e, '$.imperial'), '$.windGust') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(json_extract(e, '$.imperial'), '$.pressure') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(json_extract(e, '$.imperial'), '$.pressure') = 'VARCHAR' AND json_extract_string(json_extract(e, '$.imperial'), '$.pressure') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(json_extract(e, '$.imperial'), '$.precipRate') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(json_extract(e, '$.imperial'), '$.precipRate') = 'VARCHAR' AND json_extract_string(json_extract(e, '$.imperial'), '$.precipRate') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(json_extract(e, '$.imperial'), '$.precipTotal') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(json_extract(e, '$.imperial'), '$.precipTotal') = 'VARCHAR' AND json_extract_string(json_extract(e, '$.imperial'), '$.precipTotal') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)
                    OR coalesce(json_type(json_extract(e, '$.imperial'), '$.elev') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR (json_type(json_extract(e, '$.imperial'), '$.elev') = 'VARCHAR' AND json_extract_string(json_extract(e, '$.imperial'), '$.elev') NOT IN ('NaN', 'Infinity', '-Infinity')), FALSE)))), FALSE)) AS is_corrupt
    FROM parsed
)
