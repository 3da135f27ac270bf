-- One row per entry of a result event.
SELECT * EXCLUDE (event_id, place) FROM $traced_results
