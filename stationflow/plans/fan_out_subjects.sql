-- Rows in each of the three tables fed from the temperature topic.
SELECT t.table_name, count(*) AS row_count
FROM weather_messages m, (VALUES ('temperature'), ('humidity'), ('wind')) AS t(table_name)
WHERE m.topic = 'temperature'
GROUP BY t.table_name
