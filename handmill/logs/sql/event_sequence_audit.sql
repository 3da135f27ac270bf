-- The events that break what their predecessor announced.
WITH announcing AS (
    SELECT *, CASE WHEN api_type_id = 306 THEN 303 WHEN next_action_seat BETWEEN 0 AND 5 THEN 304
                   WHEN next_action_seat = -1 THEN 305 WHEN next_action_seat = -2 THEN 306
              END::BIGINT AS next_type
    FROM $timed_hand_events),
expecting AS (
    SELECT *, lag(event_id) OVER log AS prev_event_id,
           lag(next_type, 1, 303) OVER log AS expected_type,
           lag(if(next_type = 304, next_action_seat, NULL)) OVER log AS expected_seat
    FROM announcing WINDOW log AS (PARTITION BY capture_id ORDER BY timestamp_ms, event_id))
SELECT event_id, capture_id, prev_event_id, api_type_id, expected_type, expected_seat,
       if(api_type_id = expected_type, 'wrong_seat', 'wrong_type') AS problem
FROM expecting
WHERE api_type_id <> expected_type
   OR expected_type = 304 AND seat_index IS DISTINCT FROM expected_seat
