-- One row per player, counted directly over the per-street rows.
WITH outcome AS (
    SELECT DISTINCT hand_id, player_id, 'TOURNAMENT' AS game_type,
           hole_cards IS DISTINCT FROM [] AS shown, went_to_showdown = 1 AS went,
           won_at_showdown = 1 AS won, net_profit, total_invested AS invested
    FROM $int_player_hands)
SELECT player_id,
       count(DISTINCT hand_id) AS total_hands,
       count(DISTINCT hand_id) FILTER (is_vpip = 1) AS vpip_hands,
       count(DISTINCT hand_id) FILTER (is_pfr = 1) AS pfr_hands,
       count(DISTINCT hand_id) FILTER (is_3bet = 1) AS threebet_hands,
       count(DISTINCT hand_id) FILTER (cbet_flop = 1) AS flopcb_hands,
       count(DISTINCT hand_id) FILTER (shown AND went) AS showdown_hands,
       count(DISTINCT hand_id) FILTER (shown AND won) AS won_hands,
       count(*) FILTER (shown AND phase_name = 'FLOP') AS saw_flop,
       count(*) FILTER (shown AND phase_name = 'TURN') AS saw_turn,
       count(*) FILTER (shown AND phase_name = 'RIVER') AS saw_river,
       count(*) FILTER (shown AND won AND phase_name = 'FLOP') AS won_flop,
       count(*) FILTER (shown AND won AND phase_name = 'TURN') AS won_turn,
       count(*) FILTER (shown AND won AND phase_name = 'RIVER') AS won_river,
       sum(if(shown, aggressive_actions, 0))::BIGINT AS aggressive,
       sum(if(shown, passive_actions, 0))::BIGINT AS passive,
       count(shown) AS result_rows,
       sum(ifnull(net_profit, 0))::BIGINT AS total_profit,
       sum(ifnull(invested, 0))::BIGINT AS total_invested
FROM $int_player_actions
JOIN $distinct_hands USING (hand_id)
LEFT JOIN outcome USING (hand_id, player_id, game_type)
GROUP BY player_id
