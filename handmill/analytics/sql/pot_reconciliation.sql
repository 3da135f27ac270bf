-- Whether each pot grew by the chips bet and was paid out in full.
WITH betting AS (
    SELECT hand_id, last(pot ORDER BY phase, action_order) AS last_pot,
           count(*) FILTER (growth <> bet_chip) AS broken
    FROM (SELECT *, pot - lag(pot) OVER (PARTITION BY hand_id ORDER BY phase, action_order)
                     AS growth
          FROM player_actions WHERE phase BETWEEN 0 AND 3)
    GROUP BY hand_id),
payouts AS (
    SELECT hand_id, sum(reward_chip)::BIGINT AS paid_out FROM $distinct_results GROUP BY ALL)
SELECT hand_id, last_pot, paid_out, ifnull(broken, 0) AS broken_steps,
       CASE last_pot = paid_out WHEN false THEN 'payout_differs'
            WHEN true THEN if(broken > 0, 'broken_steps', 'ok') ELSE 'incomplete' END AS status
FROM betting FULL JOIN payouts USING (hand_id)
