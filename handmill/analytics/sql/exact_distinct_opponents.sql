-- Each player's hands and true number of different opponents.
SELECT own.player_id, count(DISTINCT hand_id) AS hand_count,
       count(DISTINCT other.player_id) - 1 AS opponents
FROM $seated_players AS own JOIN $seated_players AS other USING (hand_id)
GROUP BY own.player_id
