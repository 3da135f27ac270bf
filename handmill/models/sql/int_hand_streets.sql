-- One row per hand and street that its events name.
SELECT hand_id, ['PREFLOP', 'FLOP', 'TURN', 'RIVER'][phase + 1] AS phase_name,
       starting_pot, ending_pot,
       count(DISTINCT player_id) AS active_players,
       count(action_order) AS total_actions,
       count(*) FILTER (action_name IN ('BET', 'RAISE')) AS aggressive_actions,
       count(*) FILTER (action_name = 'FOLD') AS fold_actions,
       coalesce(sum(bet_chip), 0)::BIGINT AS total_bets,
       aggressive_actions / greatest(total_actions, 1) AS aggression_frequency
FROM (SELECT hand_id, phase, min(pot) AS starting_pot, max(pot) AS ending_pot
      FROM $stg_hand_events WHERE hand_id IS NOT NULL AND phase BETWEEN 0 AND 3 GROUP BY ALL)
LEFT JOIN $stg_player_actions USING (hand_id, phase)
GROUP BY hand_id, phase, starting_pot, ending_pot
