-- Bets per player, street and size.
WITH answered AS (
    SELECT *, bool_and(action_name IS NOT DISTINCT FROM 'FOLD') OVER (
        PARTITION BY hand_id, phase ORDER BY action_order
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS all_fold
    FROM player_actions WHERE phase BETWEEN 1 AND 3)
SELECT player_id, phase, least(4 * bet_chip // (pot - bet_chip), 5)::INT AS quarter_pots,
       count(*) AS bets, avg(bet_chip / (pot - bet_chip)) AS avg_size,
       count(*) FILTER (all_fold) AS took_pot,
       count(*) / sum(count(*)) OVER (PARTITION BY player_id, phase) AS share
FROM answered
WHERE player_id IS NOT NULL AND action_name = 'BET' AND bet_chip BETWEEN 1 AND pot - 1
GROUP BY 1, 2, 3
