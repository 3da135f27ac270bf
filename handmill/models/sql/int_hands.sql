-- One row per hand.
WITH known AS (SELECT * FROM $distinct_hands),
paid AS (
    SELECT hand_id, count(*) AS players, count(reward_chip) AS rewarded,
           count(*) FILTER (reward_chip > 0) AS winners, sum(reward_chip)::BIGINT AS final_pot,
           ifnull(final_pot, 0) AS total_profit, max(hand_ranking) AS winning_hand_strength
    FROM $distinct_results GROUP BY hand_id),
bet AS (
    SELECT hand_id,
           count(DISTINCT player_id) FILTER (
               action_name IN ('BET', 'RAISE', 'CALL', 'ALL_IN')
               OR action_name = 'CHECK' AND (phase > 0 OR phase = 0 AND seat_index = bb_seat)
           ) AS playing,
           max(if(action_name IN ('ALL_IN', 'CALL'), 2, 0)) AS at_least,
           count(DISTINCT player_id) FILTER (phase = 0 AND action_name IN ('BET', 'RAISE', 'CALL'))
               AS vpip_players,
           count(DISTINCT player_id) FILTER (phase = 0 AND action_name IN ('BET', 'RAISE'))
               AS pfr_players,
           max(phase) AS last_phase, count(DISTINCT phase) AS total_phases,
           count(DISTINCT phase) FILTER (action_name IN ('BET', 'RAISE')) AS betting_phases
    FROM player_actions JOIN known USING (hand_id) GROUP BY hand_id)
SELECT hand_id, start_timestamp, game_type, button_seat, sb_seat, bb_seat, bb, community_cards,
       ['23456789TJQKA'[c // 4 + 1] || 'shdc'[c % 4 + 1]
        FOR c IN community_cards IF c BETWEEN 0 AND 51] AS community_cards_str,
       final_pot,
       if(playing IS NULL, NULL, greatest(playing, at_least, rewarded)) AS active_players,
       vpip_players, pfr_players, players AS players_at_showdown, winners AS winners_at_showdown,
       winners AS winners_count, last_phase, total_phases, betting_phases, total_profit,
       winning_hand_strength
FROM known LEFT JOIN paid USING (hand_id) LEFT JOIN bet USING (hand_id)
