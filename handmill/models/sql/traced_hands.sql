-- One row per deal of an identified hand, with the deal's event_id.
SELECT hand_id, event_timestamp AS start_timestamp, end_timestamp,
       if(next_blind_unix_seconds = -1, 'RING_GAME', 'TOURNAMENT') AS game_type,
       board AS community_cards,
       ['23456789TJQKA'[c // 4 + 1] || 'shdc'[c % 4 + 1] FOR c IN board IF c BETWEEN 0 AND 51]
           AS community_cards_str,
       seat_user_ids, button_seat, sb_seat, bb_seat, sb, bb, ante, current_blind_lv, event_id
FROM $stg_hand_events
JOIN (SELECT hand_id, end_timestamp, if(dealt = [], run_out, dealt) AS board
      FROM $latest_board_cards) USING (hand_id)
WHERE api_type_id = 303
