-- The archive read back: one line per tagged message, with its city.
-- with: _tagged_messages
SELECT city, message FROM tagged
