-- The identified hands of the staged events, one row per capture and deal time.
SELECT capture_id, epoch_ms(min(event_timestamp)) AS start_ms, hand_id,
       epoch_ms(max(event_timestamp)) AS end_ms, count(*) AS events,
       count(*) FILTER (api_type_id = 304) AS actions, max(pot) AS max_pot
FROM $stg_hand_events WHERE hand_id IS NOT NULL
GROUP BY capture_id, hand_sequence, hand_id
