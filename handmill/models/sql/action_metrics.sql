-- One row per action, with its ratios and its kind.
SELECT hand_id, phase, action_order, player_id,
       player_chip / nullif(pot, 0) AS stack_to_pot_ratio,
       bet_chip / nullif(bb, 0) AS pressure_index,
       (action_name IN ('BET', 'RAISE', 'ALL_IN') IS TRUE)::INT AS aggressive_action,
       (action_name IS NOT DISTINCT FROM 'CALL')::INT AS passive_action,
       (action_name IS NOT DISTINCT FROM 'CHECK')::INT AS check_action,
       (action_name IS NOT DISTINCT FROM 'FOLD')::INT AS fold_action,
       (aggressive_action + passive_action + check_action + fold_action) / 4 AS action_diversity
FROM player_actions
