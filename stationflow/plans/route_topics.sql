-- Every temperature record once per target topic.
SELECT m.partition, m."offset", t.target_topic, m.value
FROM weather_messages m, (VALUES ('temperature'), ('humidity'), ('wind')) AS t(target_topic)
WHERE m.topic = 'temperature'
