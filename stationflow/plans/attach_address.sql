-- Successful replies with the polled address set as member city.
-- with: _tagged_messages
SELECT request_id, station_id, city, message FROM tagged
