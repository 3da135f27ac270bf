-- Each action with the price it faced and the players still in.
WITH turns AS (
    SELECT hand_id, phase, action_order, player_id, action_name, h.bb AS big_blind,
           coalesce(bet_chip, 0) AS chips, coalesce(pot, 0) - chips AS pot_before,
           list_distinct(list_filter(coalesce(seat_user_ids, []), lambda id: id <> -1)) AS seated,
           (sum(coalesce(bet_chip, 0))
               OVER (PARTITION BY hand_id, phase, player_id ORDER BY action_order))::BIGINT
           + if(phase = 0 AND sb_seat >= 0 AND seat_user_ids[sb_seat + 1] = player_id,
                coalesce(sb, 0), 0)
           + if(phase = 0 AND bb_seat >= 0 AND seat_user_ids[bb_seat + 1] = player_id,
                coalesce(h.bb, 0), 0) AS total
    FROM player_actions JOIN $distinct_hands AS h USING (hand_id)
    WHERE player_id IS NOT NULL AND phase BETWEEN 0 AND 3),
faced AS (
    SELECT *, greatest(0, if(phase = 0, big_blind, 0), max(total) OVER earlier_on_street) AS level,
           count(DISTINCT player_id) FILTER (action_name = 'FOLD' AND player_id IN seated)
               OVER earlier AS gone
    FROM turns
    WINDOW earlier_on_street AS (PARTITION BY hand_id, phase ORDER BY action_order
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           earlier AS (PARTITION BY hand_id ORDER BY phase, action_order
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT hand_id, phase, action_order, player_id, level,
       greatest(level - total + chips, 0) AS to_call,
       if(to_call > 0 AND pot_before > 0, to_call / (pot_before + to_call), NULL) AS pot_odds,
       (len(seated) - gone)::INT AS players_in,
       if(action_name = 'ALL_IN', if(chips <= to_call, 'CALL', if(level = 0, 'BET', 'RAISE')),
          action_name) AS effective_action
FROM faced
