-- The players of each first month who played a given number of months later.
WITH newcomers AS (
    SELECT player_id, date_trunc('month', min(start_timestamp))::DATE AS first_month,
           count(*) OVER (PARTITION BY first_month) AS cohort
    FROM $seated_players GROUP BY player_id)
SELECT first_month, date_diff('month', first_month, start_timestamp)::INT AS months_later,
       count(DISTINCT player_id) AS players, players / any_value(cohort) AS share
FROM $seated_players JOIN newcomers USING (player_id)
GROUP BY 1, 2
