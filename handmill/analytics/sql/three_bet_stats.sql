-- Three-bets and folds to them, per player.
WITH turns AS (
    SELECT *, action_name IN ('BET', 'RAISE', 'ALL_IN') AS raises,
           list(player_id) FILTER (raises) OVER (PARTITION BY hand_id ORDER BY action_order
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS raisers
    FROM player_actions WHERE phase = 0),
spots AS (
    SELECT *, len(raisers) = 1 AND raisers[1] IS DISTINCT FROM player_id AS chance,
           len(raisers) = 2 AND raisers[1] = player_id AND raisers[2] IS DISTINCT FROM player_id
               AS facing
    FROM turns WHERE player_id IS NOT NULL)
SELECT player_id, count(DISTINCT hand_id) AS hand_count,
       count(DISTINCT hand_id) FILTER (chance) AS chances,
       count(DISTINCT hand_id) FILTER (chance AND raises) AS three_bets,
       count(DISTINCT hand_id) FILTER (facing) AS faced,
       count(DISTINCT hand_id) FILTER (facing AND action_name = 'FOLD') AS folds,
       three_bets / greatest(chances, 1) AS three_bet_rate, folds / greatest(faced, 1) AS fold_rate
FROM spots GROUP BY player_id
