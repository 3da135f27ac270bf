-- The record between players who met in ten hands or more.
WITH seats AS (
    SELECT hand_id, start_timestamp, player_id, if(hand_ranking >= 1, hand_ranking, NULL) AS place
    FROM $seated_players LEFT JOIN $distinct_results USING (hand_id, player_id))
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS hand_count,
       count(DISTINCT a.start_timestamp::DATE) AS days, max(a.start_timestamp) AS last_met,
       count(a.place + b.place) AS showdowns,
       count(*) FILTER (a.place < b.place) AS a_wins, count(*) FILTER (b.place < a.place) AS b_wins
FROM seats AS a JOIN seats AS b ON a.hand_id = b.hand_id AND a.player_id < b.player_id
GROUP BY ALL HAVING count(*) >= 10
