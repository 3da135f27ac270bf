-- The failures of each test of the four staging tables.
WITH dealt AS (FROM $stg_hands),
of_events AS (
    SELECT
        count(if(COLUMNS(['event_timestamp', 'hand_sequence', 'api_type_id']) IS NULL, 1, NULL))
            AS 'stg_hand_events \0 not_null',
        count(if((COLUMNS(['hand_sequence', 'pot']) >= 0) IS NOT TRUE, 1, NULL))
            AS 'stg_hand_events \0 positive_value_or_zero',
        count(*) FILTER (phase NOT BETWEEN 0 AND 3) AS "stg_hand_events phase accepted_values",
        count(*) FILTER (api_type_id NOT BETWEEN 303 AND 306)
            AS "stg_hand_events api_type_id accepted_values"
    FROM $stg_hand_events),
of_hands AS (
    SELECT
        (SELECT count(*) FROM (SELECT hand_id FROM dealt GROUP BY hand_id
                               HAVING count(hand_id) > 1))
            AS "stg_hands hand_id unique",
        count(if(COLUMNS(['hand_id', 'game_type', 'button_seat', 'sb_seat', 'bb_seat', 'sb',
            'bb', 'ante']) IS NULL, 1, NULL))
            AS 'stg_hands \0 not_null',
        count(*) FILTER (game_type NOT IN ('RING_GAME', 'TOURNAMENT'))
            AS "stg_hands game_type accepted_values",
        count(if(COLUMNS(['button_seat', 'sb_seat', 'bb_seat']) NOT BETWEEN 0 AND 5, 1, NULL))
            AS 'stg_hands \0 accepted_range',
        count(*) FILTER (bb < 2 * sb) AS "stg_hands bb expression_is_true"
    FROM dealt),
of_actions AS (
    SELECT
        count(if(COLUMNS(['hand_id', 'event_timestamp', 'phase', 'action_order', 'player_id',
            'action_name', 'bet_chip', 'pot', 'player_chip', 'seat_index']) IS NULL, 1, NULL))
            AS 'stg_player_actions \0 not_null',
        count(*) FILTER (phase NOT BETWEEN 0 AND 3) AS "stg_player_actions phase accepted_values",
        count(*) FILTER (seat_index NOT BETWEEN 0 AND 5)
            AS "stg_player_actions seat_index accepted_values",
        count(*) FILTER (action_name NOT IN ('CHECK', 'BET', 'FOLD', 'CALL', 'RAISE', 'ALL_IN'))
            AS "stg_player_actions action_name accepted_values",
        count(if((COLUMNS(['action_order', 'pot']) > 0) IS NOT TRUE, 1, NULL))
            AS 'stg_player_actions \0 positive_value',
        count(if((COLUMNS(['bet_chip', 'player_chip']) >= 0) IS NOT TRUE, 1, NULL))
            AS 'stg_player_actions \0 positive_value_or_zero'
    FROM $stg_player_actions),
of_results AS (
    SELECT
        count(if(COLUMNS(['hand_id', 'player_id', 'hole_cards', 'reward_chip']) IS NULL, 1, NULL))
            AS 'stg_hand_results \0 not_null',
        count(*) FILTER (rank_type NOT BETWEEN 0 AND 12)
            AS "stg_hand_results rank_type accepted_range",
        count(*) FILTER (len(hole_cards_str) > 2)
            AS "stg_hand_results hole_cards_str expression_is_true"
    FROM $stg_hand_results),
counts AS (
    FROM of_events POSITIONAL JOIN of_hands
    POSITIONAL JOIN of_actions POSITIONAL JOIN of_results)
SELECT * FROM $listed_failures
