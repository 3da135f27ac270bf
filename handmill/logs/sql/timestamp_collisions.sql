-- The milliseconds that several hand events of one capture share.
WITH payloads AS (
    SELECT capture_id, timestamp_ms, count(*) AS distinct_events
    FROM (SELECT DISTINCT * EXCLUDE (event_id, loaded_at) FROM $timed_hand_events) GROUP BY ALL)
SELECT capture_id, timestamp_ms, count(*) AS events, distinct_events,
       list(api_type_id ORDER BY event_id) AS api_type_ids, events * events AS rejoined_rows
FROM $timed_hand_events JOIN payloads USING (capture_id, timestamp_ms)
GROUP BY capture_id, timestamp_ms, distinct_events
HAVING events > 1
