-- Each player's hands, looseness, raising and aggression. Ratios are rounded in exact integers.
SELECT player_id, count(DISTINCT hand_id) AS total_hands,
       count(DISTINCT hand_id) FILTER (phase = 0 AND (pushes OR action_name = 'CALL'))
           AS vpip_hands,
       count(DISTINCT hand_id) FILTER (phase = 0 AND pushes) AS pfr_hands,
       count(*) FILTER (pushes) AS aggressive_actions,
       count(*) FILTER (action_name = 'CALL') AS passive_actions,
       (20000 * vpip_hands + total_hands) // (2 * total_hands) / 10000 AS vpip_ratio,
       (20000 * pfr_hands + total_hands) // (2 * total_hands) / 10000 AS pfr_ratio,
       max(event_timestamp) AS last_action_at
FROM (SELECT *, action_name IN ('BET', 'RAISE', 'ALL_IN') AS pushes FROM player_actions)
WHERE player_id IS NOT NULL GROUP BY player_id
