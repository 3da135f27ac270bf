-- The numbers in a hand that are no cards or were dealt twice.
WITH cards AS (
    SELECT hand_id, unnest(hole_cards) AS card, player_id FROM $distinct_results
    UNION ALL SELECT hand_id, unnest(community_cards), NULL FROM $distinct_hands)
SELECT hand_id, card,
       CASE WHEN card NOT BETWEEN 0 AND 51 THEN 'not_a_card'
            WHEN count(*) > 1 THEN 'dealt_twice' END AS problem,
       count(*) - count(player_id) AS on_board, count(player_id) AS in_holes,
       list_sort(list_distinct(list(player_id))) AS player_ids
FROM cards WHERE card <> -1 GROUP BY hand_id, card HAVING problem IS NOT NULL
