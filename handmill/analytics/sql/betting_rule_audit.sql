-- One row per action and betting rule that it breaks.
WITH turns AS (
    SELECT *, sum(ifnull(bet_chip, 0))
                  OVER (PARTITION BY hand_id, phase, player_id ORDER BY action_order) AS total
    FROM player_actions WHERE phase BETWEEN 0 AND 3 AND player_id IS NOT NULL),
breaches AS (
    SELECT *, 'small_bet' AS rule FROM turns WHERE action_name = 'BET' AND bet_chip < bb
    UNION ALL
    SELECT now.*, 'small_raise' FROM turns AS now SEMI JOIN turns AS earlier
        ON earlier.hand_id = now.hand_id AND earlier.phase = now.phase
        AND earlier.action_order < now.action_order AND now.total < 2 * earlier.total
    WHERE now.action_name = 'RAISE' AND now.phase > 0
    UNION ALL
    SELECT *, 'paid_check_or_fold' FROM turns
    WHERE action_name IN ('CHECK', 'FOLD') AND bet_chip <> 0
    UNION ALL
    SELECT *, 'all_in_keeps_chips' FROM turns WHERE action_name = 'ALL_IN' AND player_chip <> 0
    UNION ALL
    SELECT now.*, 'acts_after_exit' FROM turns AS now SEMI JOIN turns AS earlier
        ON earlier.hand_id = now.hand_id AND earlier.player_id = now.player_id
        AND (earlier.phase, earlier.action_order) < (now.phase, now.action_order)
        AND earlier.action_name IN ('FOLD', 'ALL_IN'))
SELECT hand_id, phase, action_order, rule, player_id FROM breaches
