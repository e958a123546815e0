-- Shared definitions: broker records decoded and flattened as the JSON reader types them.
decoded AS (
    SELECT topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS t
    FROM weather_messages
), objects AS (
    SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(CAST(t AS JSON)) = 'OBJECT'
                   THEN CAST(t AS JSON) END AS j
    FROM decoded
), shaped AS (
    SELECT *, coalesce(json_type(j, '$.observations') = 'ARRAY'
                       AND list_bool_or(list_transform(CAST(json_extract(j, '$.observations[*]') AS JSON[]),
                                                       lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))), FALSE) AS bad_array
    FROM objects
), firsts AS (
    SELECT *, CASE WHEN NOT bad_array AND json_type(j, '$.observations[0]') = 'OBJECT'
                   THEN json_extract(j, '$.observations[0]') END AS o,
              CASE WHEN NOT bad_array THEN j END AS m
    FROM shaped
), parsed AS (
    SELECT *, CASE WHEN json_type(o, '$.imperial') = 'OBJECT' THEN json_extract(o, '$.imperial') END AS imp
    FROM firsts
), flat AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           CASE json_type(o, '$.stationID') WHEN 'VARCHAR' THEN json_extract_string(o, '$.stationID') WHEN 'DOUBLE' THEN CAST(json_extract(o, '$.stationID') AS VARCHAR) WHEN 'BIGINT' THEN CAST(json_extract(o, '$.stationID') AS VARCHAR) WHEN 'UBIGINT' THEN CAST(json_extract(o, '$.stationID') AS VARCHAR) END AS station_id,
           TRY_CAST(substr(CASE json_type(o, '$.obsTimeUtc') WHEN 'VARCHAR' THEN json_extract_string(o, '$.obsTimeUtc') WHEN 'DOUBLE' THEN CAST(json_extract(o, '$.obsTimeUtc') AS VARCHAR) WHEN 'BIGINT' THEN CAST(json_extract(o, '$.obsTimeUtc') AS VARCHAR) WHEN 'UBIGINT' THEN CAST(json_extract(o, '$.obsTimeUtc') AS VARCHAR) END, 1, 10) AS DATE) AS obs_time_utc,
           CASE json_type(o, '$.obsTimeLocal') WHEN 'VARCHAR' THEN json_extract_string(o, '$.obsTimeLocal') WHEN 'DOUBLE' THEN CAST(json_extract(o, '$.obsTimeLocal') AS VARCHAR) WHEN 'BIGINT' THEN CAST(json_extract(o, '$.obsTimeLocal') AS VARCHAR) WHEN 'UBIGINT' THEN CAST(json_extract(o, '$.obsTimeLocal') AS VARCHAR) END AS obs_time_local,
           CASE json_type(o, '$.neighborhood') WHEN 'VARCHAR' THEN json_extract_string(o, '$.neighborhood') WHEN 'DOUBLE' THEN CAST(json_extract(o, '$.neighborhood') AS VARCHAR) WHEN 'BIGINT' THEN CAST(json_extract(o, '$.neighborhood') AS VARCHAR) WHEN 'UBIGINT' THEN CAST(json_extract(o, '$.neighborhood') AS VARCHAR) END AS neighborhood,
           CASE json_type(o, '$.softwareType') WHEN 'VARCHAR' THEN json_extract_string(o, '$.softwareType') WHEN 'DOUBLE' THEN CAST(json_extract(o, '$.softwareType') AS VARCHAR) WHEN 'BIGINT' THEN CAST(json_extract(o, '$.softwareType') AS VARCHAR) WHEN 'UBIGINT' THEN CAST(json_extract(o, '$.softwareType') AS VARCHAR) END AS software_type,
           CASE json_type(o, '$.solarRadiation') WHEN 'VARCHAR' THEN json_extract_string(o, '$.solarRadiation') WHEN 'DOUBLE' THEN CAST(json_extract(o, '$.solarRadiation') AS VARCHAR) WHEN 'BIGINT' THEN CAST(json_extract(o, '$.solarRadiation') AS VARCHAR) WHEN 'UBIGINT' THEN CAST(json_extract(o, '$.solarRadiation') AS VARCHAR) END AS solar_radiation,
           CASE WHEN json_type(o, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.lon') AS FLOAT) WHEN json_type(o, '$.lon') = 'VARCHAR' AND json_extract_string(o, '$.lon') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(o, '$.lon') AS FLOAT) END AS lon,
           CASE json_type(o, '$.realtimeFrequency') WHEN 'VARCHAR' THEN json_extract_string(o, '$.realtimeFrequency') WHEN 'DOUBLE' THEN CAST(json_extract(o, '$.realtimeFrequency') AS VARCHAR) WHEN 'BIGINT' THEN CAST(json_extract(o, '$.realtimeFrequency') AS VARCHAR) WHEN 'UBIGINT' THEN CAST(json_extract(o, '$.realtimeFrequency') AS VARCHAR) END AS realtime_frequency,
           CASE WHEN json_type(o, '$.epoch') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.epoch') AS BIGINT) END AS epoch,
           CASE WHEN json_type(o, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.lat') AS FLOAT) WHEN json_type(o, '$.lat') = 'VARCHAR' AND json_extract_string(o, '$.lat') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(o, '$.lat') AS FLOAT) END AS lat,
           CASE json_type(o, '$.uv') WHEN 'VARCHAR' THEN json_extract_string(o, '$.uv') WHEN 'DOUBLE' THEN CAST(json_extract(o, '$.uv') AS VARCHAR) WHEN 'BIGINT' THEN CAST(json_extract(o, '$.uv') AS VARCHAR) WHEN 'UBIGINT' THEN CAST(json_extract(o, '$.uv') AS VARCHAR) END AS uv,
           coalesce(CASE WHEN json_type(o, '$.windir') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.windir') AS FLOAT) WHEN json_type(o, '$.windir') = 'VARCHAR' AND json_extract_string(o, '$.windir') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(o, '$.windir') AS FLOAT) END, CASE WHEN json_type(o, '$.winddir') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.winddir') AS FLOAT) WHEN json_type(o, '$.winddir') = 'VARCHAR' AND json_extract_string(o, '$.winddir') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(o, '$.winddir') AS FLOAT) END) AS windir,
           CASE WHEN json_type(o, '$.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.humidity') AS FLOAT) WHEN json_type(o, '$.humidity') = 'VARCHAR' AND json_extract_string(o, '$.humidity') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(o, '$.humidity') AS FLOAT) END AS humidity,
           CAST(CASE WHEN json_type(o, '$.qcStatus') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.qcStatus') AS BIGINT) END AS INTEGER) AS qc_status,
           CASE WHEN json_type(imp, '$.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(imp, '$.temp') AS FLOAT) WHEN json_type(imp, '$.temp') = 'VARCHAR' AND json_extract_string(imp, '$.temp') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(imp, '$.temp') AS FLOAT) END AS temp,
           CASE WHEN json_type(imp, '$.heatIndex') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(imp, '$.heatIndex') AS FLOAT) WHEN json_type(imp, '$.heatIndex') = 'VARCHAR' AND json_extract_string(imp, '$.heatIndex') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(imp, '$.heatIndex') AS FLOAT) END AS heat_index,
           CASE json_type(m, '$.city') WHEN 'VARCHAR' THEN json_extract_string(m, '$.city') WHEN 'DOUBLE' THEN CAST(json_extract(m, '$.city') AS VARCHAR) WHEN 'BIGINT' THEN CAST(json_extract(m, '$.city') AS VARCHAR) WHEN 'UBIGINT' THEN CAST(json_extract(m, '$.city') AS VARCHAR) END AS city,
           CASE WHEN json_type(imp, '$.dewpt') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(imp, '$.dewpt') AS FLOAT) WHEN json_type(imp, '$.dewpt') = 'VARCHAR' AND json_extract_string(imp, '$.dewpt') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(imp, '$.dewpt') AS FLOAT) END AS dewpt,
           CASE WHEN json_type(imp, '$.windChill') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(imp, '$.windChill') AS FLOAT) WHEN json_type(imp, '$.windChill') = 'VARCHAR' AND json_extract_string(imp, '$.windChill') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(imp, '$.windChill') AS FLOAT) END AS wind_chill,
           CASE WHEN json_type(imp, '$.windSpeed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(imp, '$.windSpeed') AS FLOAT) WHEN json_type(imp, '$.windSpeed') = 'VARCHAR' AND json_extract_string(imp, '$.windSpeed') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(imp, '$.windSpeed') AS FLOAT) END AS wind_speed,
           CASE WHEN json_type(imp, '$.windGust') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(imp, '$.windGust') AS FLOAT) WHEN json_type(imp, '$.windGust') = 'VARCHAR' AND json_extract_string(imp, '$.windGust') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(imp, '$.windGust') AS FLOAT) END AS wind_gust,
           CASE WHEN json_type(imp, '$.pressure') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(imp, '$.pressure') AS FLOAT) WHEN json_type(imp, '$.pressure') = 'VARCHAR' AND json_extract_string(imp, '$.pressure') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(imp, '$.pressure') AS FLOAT) END AS pressure,
           CASE WHEN json_type(imp, '$.precipRate') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(imp, '$.precipRate') AS FLOAT) WHEN json_type(imp, '$.precipRate') = 'VARCHAR' AND json_extract_string(imp, '$.precipRate') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(imp, '$.precipRate') AS FLOAT) END AS precip_rate,
           CASE WHEN json_type(imp, '$.precipTotal') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(imp, '$.precipTotal') AS FLOAT) WHEN json_type(imp, '$.precipTotal') = 'VARCHAR' AND json_extract_string(imp, '$.precipTotal') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(imp, '$.precipTotal') AS FLOAT) END AS precip_total,
           CASE WHEN json_type(imp, '$.elev') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(imp, '$.elev') AS FLOAT) WHEN json_type(imp, '$.elev') = 'VARCHAR' AND json_extract_string(imp, '$.elev') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(imp, '$.elev') AS FLOAT) END AS elev,
           CASE json_type(o, '$.country') WHEN 'VARCHAR' THEN json_extract_string(o, '$.country') WHEN 'DOUBLE' THEN CAST(json_extract(o, '$.country') AS VARCHAR) WHEN 'BIGINT' THEN CAST(json_extract(o, '$.country') AS VARCHAR) WHEN 'UBIGINT' THEN CAST(json_extract(o, '$.country') AS VARCHAR) END AS country
,
           CASE json_type(o, '$.obsTimeUtc') WHEN 'VARCHAR' THEN json_extract_string(o, '$.obsTimeUtc') WHEN 'DOUBLE' THEN CAST(json_extract(o, '$.obsTimeUtc') AS VARCHAR) WHEN 'BIGINT' THEN CAST(json_extract(o, '$.obsTimeUtc') AS VARCHAR) WHEN 'UBIGINT' THEN CAST(json_extract(o, '$.obsTimeUtc') AS VARCHAR) END AS obs_time_utc_text
    FROM parsed
)
