-- How often each card came on a sound flop.
WITH flops AS (
    SELECT list_distinct([c FOR c IN community_cards[:3] IF c BETWEEN 0 AND 51]) AS flop
    FROM $distinct_hands WHERE len(flop) = 3),
counted AS (
    SELECT c, count(flop) AS seen, sum(count(flop)) OVER () / 52 AS expected
    FROM range(52) AS deck(c) LEFT JOIN (SELECT flop, unnest(flop) AS c FROM flops) USING (c)
    GROUP BY c)
SELECT '23456789TJQKA'[c // 4 + 1] || 'shdc'[c % 4 + 1] AS card, seen, expected,
       if(expected = 0, 0, (seen - expected) / sqrt(expected * 49 / 52)) AS z_score
FROM counted
