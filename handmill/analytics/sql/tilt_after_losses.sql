-- How often players pay to play within ten hands of losing twenty big blinds, and otherwise.
WITH careers AS (
    SELECT *, (invested > forced)::INT AS pays,
           ifnull(min(net_mbb) OVER (PARTITION BY player_id ORDER BY start_timestamp, hand_id
                  ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 0) <= -20000 AS sore
    FROM $hand_ledger)
SELECT player_id, count(*) FILTER (net_mbb <= -20000) AS big_losses,
       count(*) FILTER (sore) AS hands_after_loss, count(*) FILTER (NOT sore) AS other_hands,
       ifnull(avg(pays) FILTER (sore), 0) AS play_rate_after_loss,
       avg(pays) FILTER (NOT sore) AS usual_play_rate
FROM careers GROUP BY player_id HAVING big_losses > 0
