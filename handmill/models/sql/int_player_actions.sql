-- One row per hand, player and street.
WITH labelled AS (
    SELECT *,
           if(phase >= 0, ['PREFLOP', 'FLOP', 'TURN', 'RIVER'][phase + 1], NULL) AS phase_name,
           action_name IN ('BET', 'RAISE', 'ALL_IN') AS pushes,
           arg_max(pushes, action_order) FILTER (phase = 0 AND action_name IS NOT NULL)
               OVER (PARTITION BY hand_id, player_id) AS pushed_last
    FROM player_actions)
SELECT hand_id, player_id, phase_name,
       (count(*) FILTER (phase = 0 AND (pushes OR action_name = 'CALL')) > 0)::INT AS is_vpip,
       (count(*) FILTER (phase = 0 AND pushes) > 0)::INT AS is_pfr,
       (count(*) FILTER (phase = 0 AND pushes AND action_name <> 'BET' AND action_order > 1)
           > 0)::INT AS is_3bet,
       count(*) FILTER (pushes) AS aggressive_actions,
       count(*) FILTER (action_name = 'CALL') AS passive_actions,
       (count(player_id) FILTER (phase = 1 AND pushes AND pushed_last) > 0)::INT AS cbet_flop
FROM labelled
GROUP BY ALL
