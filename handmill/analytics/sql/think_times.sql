-- Think times per player and kind of action.
WITH timed AS (
    SELECT *, epoch_ms(event_timestamp) - lag(epoch_ms(event_timestamp))
                  OVER (PARTITION BY hand_id, phase ORDER BY action_order) AS ms
    FROM player_actions WHERE phase BETWEEN 0 AND 3)
SELECT player_id, action_name, count(*) AS actions,
       list(ms ORDER BY ms)[(count(*) + 1) // 2] AS median_ms,
       list(ms ORDER BY ms)[(9 * count(*) + 9) // 10] AS p90_ms,
       max(ms) AS max_ms, count(*) FILTER (ms > 20000) AS over_limit
FROM timed WHERE ms > 0 AND player_id IS NOT NULL AND action_name IS NOT NULL
GROUP BY player_id, action_name
