-- How each starting hand fares at contested showdowns.
WITH ranked AS (FROM $distinct_results WHERE hand_ranking >= 1),
contested AS (
    SELECT hand_id, count(*) FILTER (hand_ranking = 1) AS winners
    FROM ranked GROUP BY hand_id HAVING count(*) >= 2)
SELECT hand_str, hand_category, count(*) AS showdowns, count(DISTINCT player_id) AS players,
       count(*) FILTER (hand_ranking = 1) AS wins,
       count(*) FILTER (hand_ranking = 1 AND winners >= 2) AS chops, wins / showdowns AS win_rate
FROM ranked JOIN contested USING (hand_id) JOIN $hole_card_classes USING (hand_id, player_id)
WHERE hand_str IS NOT NULL
GROUP BY hand_str, hand_category
