-- One row per deal of an identified hand.
SELECT * EXCLUDE (event_id) FROM $traced_hands
