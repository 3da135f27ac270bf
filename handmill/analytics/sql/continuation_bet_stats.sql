-- Continuation bets and folds to them, per player.
WITH pushes AS (FROM player_actions WHERE action_name IN ('BET', 'RAISE', 'ALL_IN')),
leaders AS (
    SELECT hand_id, last(player_id ORDER BY action_order) AS leader
    FROM pushes WHERE phase = 0 GROUP BY hand_id),
bets AS (
    SELECT hand_id, min(action_order) AS cbet FROM pushes JOIN leaders USING (hand_id)
    WHERE phase = 1 AND player_id = leader GROUP BY hand_id),
on_flop AS (
    SELECT hand_id, player_id, player_id IS NOT DISTINCT FROM leader AS leads, cbet,
           max(action_order) > cbet AS acts_after,
           first(action_name ORDER BY action_order) FILTER (action_order > cbet) AS answer
    FROM player_actions LEFT JOIN leaders USING (hand_id) LEFT JOIN bets USING (hand_id)
    WHERE phase = 1 AND player_id IS NOT NULL GROUP BY hand_id, player_id, leader, cbet)
SELECT player_id, count(*) AS flops, count(*) FILTER (leads) AS chances,
       count(cbet) FILTER (leads) AS cbets, count(*) FILTER (NOT leads AND acts_after) AS faced,
       count(*) FILTER (NOT leads AND answer = 'FOLD') AS folds,
       cbets / greatest(chances, 1) AS cbet_rate, folds / greatest(faced, 1) AS fold_rate
FROM on_flop GROUP BY player_id
