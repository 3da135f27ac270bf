-- Each player's five most frequent lines past the flop.
WITH streets AS (
    SELECT hand_id, player_id, phase, string_agg(letter, '' ORDER BY action_order) AS letters
    FROM $lettered_actions WHERE player_id IS NOT NULL GROUP BY ALL),
lines AS (
    SELECT player_id, string_agg(letters, '/' ORDER BY phase) AS line
    FROM streets GROUP BY hand_id, player_id HAVING max(phase) > 0)
SELECT player_id,
       row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, line)::INT AS line_rank,
       line, count(*) AS hand_count, count(*) / sum(count(*)) OVER (PARTITION BY player_id) AS share
FROM lines GROUP BY player_id, line QUALIFY line_rank <= 5
