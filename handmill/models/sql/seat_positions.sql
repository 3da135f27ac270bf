-- The position of every player and seat that acts in a known hand.
SELECT DISTINCT hand_id, player_id, seat_index,
       CASE seat_index WHEN button_seat THEN 'BTN' WHEN sb_seat THEN 'SB' WHEN bb_seat THEN 'BB'
            ELSE MAP {3: 'UTG', 4: 'HJ', 5: 'CO'}[(seat_index + 6 - button_seat) % 6]
       END AS position
FROM player_actions JOIN $distinct_hands USING (hand_id)
