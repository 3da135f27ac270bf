-- Each player's statistics before every hand.
WITH played AS (
    SELECT hand_id, player_id, start_timestamp,
           max(if(phase = 0 AND action_name IN ('CALL', 'BET', 'RAISE', 'ALL_IN'), 1, 0)) AS vpip,
           max(if(phase = 0 AND action_name IN ('BET', 'RAISE', 'ALL_IN'), 1, 0)) AS pfr
    FROM player_actions JOIN hands USING (hand_id) WHERE player_id IS NOT NULL GROUP BY ALL)
SELECT hand_id, player_id, row_number() OVER career - 1 AS prior_hands,
       (sum(vpip) OVER career - vpip)::BIGINT AS prior_vpip,
       (sum(pfr) OVER career - pfr)::BIGINT AS prior_pfr,
       if(prior_hands >= 10, avg(vpip) OVER recent, NULL) AS recent_vpip_rate,
       if(prior_hands >= 10, avg(pfr) OVER recent, NULL) AS recent_pfr_rate
FROM played
WINDOW career AS (PARTITION BY player_id ORDER BY start_timestamp, hand_id),
       recent AS (career ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
