-- Deals, actions, street cards and results that have a time.
SELECT * FROM api_events WHERE api_type_id BETWEEN 303 AND 306 AND timestamp_ms IS NOT NULL
