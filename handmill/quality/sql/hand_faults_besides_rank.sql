-- Each hand with its distinct rows, and those of its faults that take no ranking of cards.
WITH listed AS (
    SELECT hand_id, 'hand' AS kind,
           game_type IN ('RING_GAME', 'TOURNAMENT') AND button_seat BETWEEN 0 AND 5
           AND sb_seat BETWEEN 0 AND 5 AND bb_seat BETWEEN 0 AND 5 AND bb >= 2 * sb
           AND ante IS NOT NULL AS passes
    FROM $distinct_hands
    UNION ALL
    SELECT hand_id, 'action',
           phase BETWEEN 0 AND 3 AND seat_index BETWEEN 0 AND 5 AND player_id IS NOT NULL
           AND action_name IN ('CHECK', 'BET', 'FOLD', 'CALL', 'RAISE', 'ALL_IN')
           AND action_order > 0 AND pot > 0 AND bet_chip >= 0 AND player_chip >= 0
    FROM player_actions
    UNION ALL
    SELECT hand_id, 'result',
           len(list_filter(hole_cards, lambda card: card BETWEEN 0 AND 51)) <= 2
           AND reward_chip IS NOT NULL AND coalesce(rank_type, 0) BETWEEN 0 AND 12
    FROM $distinct_results),
counted AS (
    SELECT hand_id, bool_and(passes IS TRUE) AS all_pass,
           count(*) FILTER (kind = 'hand') AS hand_rows,
           count(*) FILTER (kind = 'action') AS action_rows,
           count(*) FILTER (kind = 'result') AS result_rows
    FROM listed GROUP BY hand_id),
judged AS (
    SELECT *, list_filter([
        if(hand_id IN (SELECT hand_id FROM $betting_rule_audit), 'betting', NULL),
        if(hand_id IN (SELECT hand_id FROM $card_audit), 'cards', NULL),
        if(all_pass, NULL, 'declared_test'),
        if(least(hand_rows, action_rows, result_rows) = 0, 'incomplete', NULL),
        if(hand_id IN (SELECT hand_id FROM $pot_reconciliation WHERE status <> 'ok'), 'pot', NULL),
        if(hand_id IN (SELECT hand_id FROM $key_violations WHERE problem = 'not_seated'),
           'seating', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM counted)
SELECT hand_id, reasons, hand_rows, action_rows, result_rows FROM judged
