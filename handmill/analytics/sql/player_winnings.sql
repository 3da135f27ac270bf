-- Winnings per player and game type.
SELECT player_id, game_type, count(*) AS hand_count,
       sum(COLUMNS(['invested', 'reward', 'net', 'net_mbb']))::BIGINT,
       ifnull(sum(reward) / nullif(sum(invested), 0), 0) AS roi, avg(net_mbb) / 10 AS bb_per_100,
       sqrt(var_samp(net_mbb) / count(*)) / 10 AS std_error
FROM $hand_ledger GROUP BY player_id, game_type HAVING count(*) >= 10
