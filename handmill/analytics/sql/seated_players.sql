-- One row per hand and seated player, with the hand's columns and the player's first seat.
SELECT *, (list_position(seat_user_ids, player_id) - 1)::BIGINT AS seat_index
FROM (SELECT *, unnest(list_distinct(seat_user_ids)) AS player_id FROM $distinct_hands)
WHERE player_id <> -1
