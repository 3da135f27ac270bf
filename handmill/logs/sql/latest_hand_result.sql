-- The latest result event of each hand.
SELECT DISTINCT ON (hand_id) hand_id, event_id, capture_id, timestamp_ms, community_cards, results,
       count(*) OVER (PARTITION BY hand_id) AS deliveries,
       count(DISTINCT capture_id) OVER (PARTITION BY hand_id) AS captures
FROM api_events WHERE api_type_id = 306 AND hand_id IS NOT NULL
ORDER BY timestamp_ms DESC NULLS LAST, event_id DESC
