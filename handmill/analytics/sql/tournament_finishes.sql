-- Each player's tournament places.
SELECT player_id, count(*) AS tournaments, count(*) FILTER (ranking = 1) AS wins,
       count(*) FILTER (ranking IN (1, 2, 3)) AS top_three, min(ranking) AS best_place,
       avg(ranking) AS avg_place
FROM $distinct_results WHERE ranking > 0 GROUP BY player_id
