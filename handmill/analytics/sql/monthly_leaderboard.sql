-- The ten biggest winners of each month and game type.
WITH field AS (
    SELECT date_trunc('month', start_timestamp)::DATE AS month_start, game_type, player_id,
           count(*) AS hand_count, sum(net_mbb)::BIGINT AS net_mbb
    FROM $hand_ledger GROUP BY ALL HAVING count(*) >= 10)
SELECT month_start, game_type,
       row_number() OVER (board ORDER BY net_mbb DESC, player_id)::INT AS place,
       player_id, hand_count, net_mbb, count(*) OVER board AS field_size
FROM field WINDOW board AS (PARTITION BY month_start, game_type)
QUALIFY place <= 10
