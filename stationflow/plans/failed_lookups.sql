-- Searches that raised instead of returning a status.
SELECT request_id, query AS name FROM search_responses WHERE status IS NULL AND error IS NOT NULL
