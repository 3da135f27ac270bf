-- One row per identified hand of the log: that of its earliest deal.
SELECT DISTINCT ON (hand_id) * EXCLUDE (event_id) FROM $traced_hands
ORDER BY start_timestamp, event_id
