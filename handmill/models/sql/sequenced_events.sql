-- Hand events with their capture's running count of deals and the pause before them.
SELECT *,
       count(*) FILTER (api_type_id = 303) OVER (PARTITION BY capture_id ORDER BY timestamp_ms)
           AS hand_sequence,
       coalesce(floor(timestamp_ms / 1000) - floor(lag(timestamp_ms) OVER log / 1000), 0)::BIGINT
           AS gap
FROM $timed_hand_events
WINDOW log AS (PARTITION BY capture_id ORDER BY timestamp_ms, event_id)
