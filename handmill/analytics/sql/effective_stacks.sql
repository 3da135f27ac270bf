-- Each player's opening, closing and effective stack in a hand.
WITH stacks AS (
    SELECT hand_id, player_id,
           first(player_chip + bet_chip ORDER BY phase, action_order) AS opening_stack,
           last(player_chip ORDER BY phase, action_order) AS closing_stack,
           first(bb ORDER BY phase, action_order) AS blind
    FROM player_actions WHERE phase BETWEEN 0 AND 3 AND player_id IS NOT NULL GROUP BY ALL),
rivals AS (
    SELECT *, max(opening_stack) OVER (PARTITION BY hand_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS deepest
    FROM stacks)
SELECT hand_id, player_id, opening_stack, closing_stack,
       if(opening_stack + deepest IS NULL, NULL, least(opening_stack, deepest)) AS effective_stack,
       if(blind > 0, effective_stack / blind, NULL) AS effective_bb
FROM rivals
