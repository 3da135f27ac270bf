-- The failures of each test of the per-street table.
WITH counts AS (
    SELECT
        count(if(COLUMNS(*) IS NULL, 1, NULL)) AS 'int_hand_streets \0 not_null',
        count(*) FILTER (hand_id NOT IN (SELECT hand_id FROM $stg_hands))
            AS "int_hand_streets hand_id relationships",
        count(*) FILTER (phase_name NOT IN ('PREFLOP', 'FLOP', 'TURN', 'RIVER'))
            AS "int_hand_streets phase_name accepted_values",
        count(if((COLUMNS(['starting_pot', 'ending_pot', 'total_actions', 'aggressive_actions',
            'fold_actions', 'total_bets']) >= 0) IS NOT TRUE, 1, NULL))
            AS 'int_hand_streets \0 positive_value_or_zero',
        count(*) FILTER (ending_pot < starting_pot)
            AS "int_hand_streets ending_pot expression_is_true",
        count(*) FILTER (active_players NOT BETWEEN 0 AND 6)
            AS "int_hand_streets active_players expression_is_true",
        count(if(COLUMNS(['aggressive_actions', 'fold_actions']) > total_actions, 1, NULL))
            AS 'int_hand_streets \0 expression_is_true',
        count(*) FILTER (aggression_frequency NOT BETWEEN 0 AND 1)
            AS "int_hand_streets aggression_frequency expression_is_true"
    FROM $int_hand_streets)
SELECT * FROM $listed_failures
