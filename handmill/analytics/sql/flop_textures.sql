-- The betting on each kind of flop.
WITH flops AS (
    SELECT hand_id, list_distinct([c FOR c IN community_cards[:3] IF c BETWEEN 0 AND 51]) AS flop
    FROM $distinct_hands WHERE len(flop) = 3)
SELECT '23456789TJQKA'[list_max(flop) // 4 + 1] AS high_card,
       list_unique([c % 4 FOR c IN flop])::INT AS suits,
       list_unique([c // 4 FOR c IN flop])::INT AS ranks,
       count(DISTINCT hand_id) AS hand_count, count(DISTINCT hand_id) FILTER (phase = 1) AS played,
       count(DISTINCT hand_id) FILTER (action_name IN ('BET', 'RAISE', 'ALL_IN')) AS bet_hands,
       count(DISTINCT hand_id) FILTER (action_name = 'RAISE') AS raised_hands,
       bet_hands / greatest(played, 1) AS bet_rate
FROM flops LEFT JOIN (FROM player_actions WHERE phase = 1) USING (hand_id)
GROUP BY 1, 2, 3
