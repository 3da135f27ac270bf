-- The main pot and side pots of each hand.
WITH stakes AS (
    SELECT hand_id, player_id, invested, if(hand_ranking >= 1, hand_ranking, NULL) AS place,
           invested > 0 AND folds IS NULL AS contends
    FROM $hand_ledger
    LEFT JOIN $distinct_results USING (hand_id, player_id)
    LEFT JOIN (SELECT hand_id, player_id, count(*) AS folds FROM player_actions
               WHERE action_name = 'FOLD' GROUP BY ALL) USING (hand_id, player_id)),
pots AS (
    SELECT hand_id, level, (row_number() OVER rising - 1)::INT AS pot_number,
           lag(level, 1, 0) OVER rising AS below, lead(level) OVER rising IS NULL AS is_last
    FROM (SELECT DISTINCT hand_id, invested AS level FROM stakes WHERE contends)
    WINDOW rising AS (PARTITION BY hand_id ORDER BY level)),
shares AS (
    SELECT *, contends AND invested >= level AS is_in,
           min(place) FILTER (is_in) OVER (PARTITION BY hand_id, level) AS best
    FROM pots JOIN stakes USING (hand_id))
SELECT hand_id, pot_number, level,
       sum(greatest(if(is_last, invested, least(invested, level)) - below, 0))::BIGINT AS chips,
       count(*) FILTER (is_in)::INT AS contenders,
       ifnull(list(player_id ORDER BY player_id) FILTER (is_in AND place = best), []) AS winner_ids
FROM shares GROUP BY hand_id, pot_number, level
