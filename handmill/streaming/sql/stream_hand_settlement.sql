-- Each hand of either table, and whether its other half exists.
SELECT hand_id,
       if(game_type IS NULL, 'awaiting_hand',
          if(count(player_id) = 0, 'awaiting_results', 'settled')) AS status,
       start_timestamp, game_type, count(player_id) AS players,
       count(*) FILTER (reward_chip > 0) AS winners, sum(reward_chip)::BIGINT AS final_pot
FROM $distinct_hands FULL JOIN $distinct_results USING (hand_id)
GROUP BY hand_id, start_timestamp, game_type
