-- The clock of each capture against that of the least capture which logged the same hand.
WITH sightings AS (
    SELECT hand_id, capture_id, min(timestamp_ms) AS ms FROM api_events
    WHERE api_type_id = 306 AND timestamp_ms IS NOT NULL GROUP BY ALL),
bases AS (
    SELECT hand_id, min(capture_id) AS base_capture_id, arg_min(ms, capture_id) AS base_ms
    FROM sightings GROUP BY hand_id)
SELECT capture_id, base_capture_id, count(*) AS hand_count, min(ms - base_ms) AS min_offset_ms,
       avg(ms - base_ms) AS avg_offset_ms, max(ms - base_ms) AS max_offset_ms
FROM sightings JOIN bases USING (hand_id) WHERE capture_id > base_capture_id
GROUP BY ALL
