-- Each player's next action after checking and seeing the street's first bet.
WITH totals AS (
    SELECT *, lag(action_name) OVER own AS before, lag(action_order) OVER own AS before_order,
           coalesce(sum(bet_chip) OVER own, 0) AS put_in,
           min(action_order) FILTER (action_name IN ('BET', 'RAISE', 'ALL_IN'))
               OVER (PARTITION BY hand_id, phase) AS first_bet
    FROM player_actions WHERE phase BETWEEN 1 AND 3
    WINDOW own AS (PARTITION BY hand_id, phase, player_id ORDER BY action_order)),
turns AS (
    SELECT *, CASE
        WHEN action_name IS DISTINCT FROM 'ALL_IN' THEN action_name
        WHEN put_in > max(put_in) OVER (
            PARTITION BY hand_id, phase ORDER BY action_order
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'RAISE'
        ELSE 'CALL' END AS answer
    FROM totals)
SELECT player_id, phase, count(*) AS chances,
       count(*) FILTER (answer IN ('BET', 'RAISE')) AS raises,
       count(*) FILTER (answer = 'CALL') AS calls,
       count(*) FILTER (answer = 'FOLD') AS folds, raises / chances AS check_raise_rate
FROM turns
WHERE player_id IS NOT NULL AND before = 'CHECK'
  AND before_order < first_bet AND first_bet < action_order
GROUP BY player_id, phase
