-- The events of hands without a long pause, each with its hand's id.
SELECT event_id, capture_id, epoch_ms(timestamp_ms) AS event_timestamp, api_type_id,
       ['EVT_DEAL', 'EVT_ACTION', 'EVT_DEAL_ROUND', 'EVT_HAND_RESULTS'][api_type_id - 302]
           AS api_type,
       hand_sequence,
       (api_type_id = 303)::INT AS is_hand_start,
       (api_type_id = 306)::INT AS is_hand_end,
       first_hand_id AS hand_id, 0 AS has_invalid_interval, max_action_interval,
       phase, action_type, bet_chip, coalesce(pot, 0) AS pot, chip, seat_user_ids, seat_index,
       next_action_seat, button_seat, sb_seat, bb_seat, sb, bb, ante, current_blind_lv,
       next_blind_unix_seconds, hole_cards, community_cards, results
FROM $sequenced_events
JOIN $hand_segments USING (capture_id, hand_sequence)
WHERE status NOT IN ('before_first_deal', 'long_gap')
