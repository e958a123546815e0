-- The poll log replayed: every successful reply as a tagged message.
-- with: _tagged_messages
SELECT request_id, station_id, city, message FROM tagged
