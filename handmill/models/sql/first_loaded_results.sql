-- One result of the log per hand and player: the first that was loaded.
SELECT DISTINCT ON (hand_id, player_id) * EXCLUDE (event_id, place) FROM $traced_results
WHERE hand_id IS NOT NULL AND player_id IS NOT NULL
ORDER BY event_id, place
