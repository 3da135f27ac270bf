-- One row per stretch of a log between deals.
SELECT capture_id, hand_sequence, count(*) AS events,
       count(*) FILTER (api_type_id = 306) AS result_events,
       min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms,
       ifnull(max(gap) FILTER (api_type_id = 304), 0) AS max_action_interval,
       first(hand_id ORDER BY timestamp_ms, event_id) FILTER (hand_id IS NOT NULL) AS first_hand_id,
       last(hand_id ORDER BY timestamp_ms, event_id) FILTER (hand_id IS NOT NULL) AS last_hand_id,
       CASE WHEN hand_sequence = 0 THEN 'before_first_deal'
            WHEN max_action_interval > 20 THEN 'long_gap'
            WHEN count(hand_id) = 0 THEN 'no_hand_id'
            ELSE if(first_hand_id = last_hand_id, 'ok', 'merged') END AS status
FROM $sequenced_events
GROUP BY capture_id, hand_sequence
