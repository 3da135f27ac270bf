-- One row per event and source test, saying whether the event fails it.
WITH verdicts AS (
    SELECT event_id, capture_id, api_type_id, unnest([
        ('timestamp_ms', 'not_null', NULL, timestamp_ms IS NULL),
        ('event_timestamp', 'not_null', NULL, timestamp_ms IS NULL),
        ('api_type_id', 'not_null', NULL, api_type_id IS NULL),
        ('hand_id', 'not_null', NULL, t = 306 AND hand_id IS NULL),
        ('results', 'not_null', NULL, t = 306 AND results IS NULL),
        ('next_blind_unix_seconds', 'not_null', NULL, t = 303 AND next_blind_unix_seconds IS NULL),
        ('seat_user_ids', 'not_null', NULL, t = 303 AND seat_user_ids IS NULL),
        ('community_cards', 'not_null', NULL, t IN (305, 306) AND community_cards IS NULL),
        ('phase', 'accepted_values', phase, t IN (303, 304, 305) AND phase NOT BETWEEN 0 AND 3),
        ('action_type', 'accepted_values', action_type,
            t = 304 AND action_type NOT BETWEEN 0 AND 5),
        ('seat_index', 'accepted_values', seat_index, t = 304 AND seat_index NOT BETWEEN 0 AND 5),
        ('next_action_seat', 'accepted_values', next_action_seat,
            t IN (302, 304) AND next_action_seat NOT BETWEEN -2 AND 5),
        ('button_seat', 'accepted_values', button_seat,
            t = 303 AND button_seat NOT BETWEEN 0 AND 5),
        ('sb_seat', 'accepted_values', sb_seat, t = 303 AND sb_seat NOT BETWEEN 0 AND 5),
        ('bb_seat', 'accepted_values', bb_seat, t = 303 AND bb_seat NOT BETWEEN 0 AND 5),
        ('pot', 'positive_value_or_zero', pot, t = 304 AND ifnull(pot, -1) < 0),
        ('chip', 'positive_value_or_zero', chip,
            t = 304 AND action_type <> 2 AND ifnull(chip, -1) < 0),
        ('bet_chip', 'positive_value_or_zero', bet_chip,
            t = 304 AND action_type IN (1, 3, 4, 5) AND ifnull(bet_chip, -1) < 0),
        ('sb', 'positive_value_or_zero', sb, t = 303 AND ifnull(sb, -1) < 0),
        ('bb', 'positive_value_or_zero', bb, t = 303 AND ifnull(bb, -1) < 0),
        ('ante', 'positive_value_or_zero', ante, t = 303 AND ifnull(ante, -1) < 0),
        ('current_blind_lv', 'positive_value_or_zero', current_blind_lv,
            t = 303 AND ifnull(current_blind_lv, -1) < 0)
    ]::STRUCT(column_name VARCHAR, test VARCHAR, bad_value BIGINT, fails BOOLEAN)[]) AS verdict
    FROM (SELECT *, api_type_id AS t FROM api_events))
SELECT event_id, capture_id, api_type_id, verdict.* FROM verdicts
