-- The kept traffic rows' keys and measures.
SELECT * EXCLUDE (entity_id, year, quarter, received_at) FROM kept_traffic
