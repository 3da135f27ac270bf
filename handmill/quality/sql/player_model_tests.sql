-- The failures of each test of the two per-player tables.
WITH played AS (FROM $int_player_hands),
of_streets AS (
    SELECT
        count(if(COLUMNS(*) IS NULL, 1, NULL)) AS 'int_player_actions \0 not_null',
        count(*) FILTER (phase_name NOT IN ('PREFLOP', 'FLOP', 'TURN', 'RIVER'))
            AS "int_player_actions phase_name accepted_values"
    FROM $int_player_actions),
of_hands AS (
    SELECT
        count(if(COLUMNS(['hand_id', 'player_id', 'seat_index', 'position', 'hand_ranking',
            'effective_stack', 'final_stack', 'net_profit', 'm_ratio', 'is_vpip',
            'is_pfr', 'is_3bet', 'cbet_flop', 'fold_to_cbet', 'went_to_showdown',
            'won_at_showdown', 'aggression_factor', 'pressure_index']) IS NULL, 1, NULL))
            AS 'int_player_hands \0 not_null',
        count(*) FILTER (hand_id NOT IN (SELECT hand_id FROM $int_hands))
            AS "int_player_hands hand_id relationships",
        count(*) FILTER (seat_index IS NOT NULL
            AND (seat_index IN (SELECT button_seat FROM hands)) IS NOT TRUE)
            AS "int_player_hands seat_index relationships",
        count(*) FILTER (position NOT IN ('BTN', 'SB', 'BB', 'UTG', 'HJ', 'CO'))
            AS "int_player_hands position accepted_values",
        count(*) FILTER (hand_type NOT IN
            ('POCKET_PAIR', 'SUITED_CONNECTOR', 'SUITED', 'CONNECTOR', 'OFFSUIT'))
            AS "int_player_hands hand_type accepted_values",
        count(*) FILTER (hand_category NOT SIMILAR TO '(PREMIUM|MEDIUM|SMALL)_(PAIR|CARDS)')
            AS "int_player_hands hand_category accepted_values",
        count(*) FILTER (hand_ranking NOT IN (-1, 1, 2, 3, 4, 5, 6))
            AS "int_player_hands hand_ranking accepted_values",
        count(*) FILTER (won_at_showdown <> 0 AND went_to_showdown <> 1)
            AS "int_player_hands won_at_showdown expression_is_true",
        (SELECT count(*) FROM (SELECT 1 FROM played GROUP BY hand_id, player_id
                               HAVING count(*) > 1))
            AS "int_player_hands hand_id,player_id unique_combination"
    FROM played),
counts AS (FROM of_streets POSITIONAL JOIN of_hands)
SELECT * FROM $listed_failures
