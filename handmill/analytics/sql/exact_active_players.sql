-- The true distinct players per month and game type, with totals.
SELECT month_start, game_type, count(DISTINCT hand_id) AS hand_count,
       count(DISTINCT player_id) AS players
FROM (SELECT hand_id, game_type, date_trunc('month', start_timestamp)::DATE AS month_start
      FROM hands)
LEFT JOIN (SELECT hand_id, player_id FROM $seated_players) USING (hand_id)
GROUP BY CUBE (month_start, game_type)
