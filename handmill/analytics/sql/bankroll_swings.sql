-- Each player's balance: its end, peak, deepest fall and longest losing streak.
WITH balances AS (
    SELECT *, sum(net_mbb) OVER career AS balance, count(*) FILTER (net >= 0) OVER career AS streak
    FROM $hand_ledger WINDOW career AS (PARTITION BY player_id ORDER BY start_timestamp, hand_id)),
swings AS (
    SELECT *, max(balance) OVER (PARTITION BY player_id ORDER BY start_timestamp, hand_id) AS high,
           count(*) FILTER (net < 0) OVER (PARTITION BY player_id, streak) AS losses
    FROM balances)
SELECT player_id, count(*) AS hand_count, sum(net_mbb)::BIGINT AS final_mbb,
       greatest(max(balance), 0)::BIGINT AS peak_mbb,
       max(greatest(high, 0) - balance)::BIGINT AS max_drawdown_mbb,
       max(losses) AS longest_losing_streak
FROM swings GROUP BY player_id
