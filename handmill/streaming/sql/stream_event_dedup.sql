-- Every event once.
SELECT DISTINCT * EXCLUDE (event_id, loaded_at) FROM api_events
