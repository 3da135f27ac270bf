-- All hand events on one time line.
SELECT event_id, row_number() OVER line AS log_position,
       lag(api_type_id) OVER line AS prev_event_type,
       lead(api_type_id) OVER line AS next_event_type,
       lag(hand_id) OVER line AS prev_hand_id,
       (floor(timestamp_ms / 1000) - floor(lag(timestamp_ms) OVER line / 1000))::BIGINT
           AS seconds_from_prev_event,
       count(*) FILTER (api_type_id = 303) OVER (ORDER BY timestamp_ms) AS hand_group
FROM $timed_hand_events
WINDOW line AS (ORDER BY timestamp_ms, event_id)
