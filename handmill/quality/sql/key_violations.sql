-- Repeated keys and rows without a parent in the staged tables.
WITH children AS (
    SELECT 'player_actions' AS table_name, hand_id, player_id FROM player_actions
    UNION ALL SELECT 'hand_results', hand_id, player_id FROM hand_results)
SELECT 'duplicate' AS problem, 'hands' AS table_name, hand_id, NULL::BIGINT AS player_id,
       count(*) AS row_count
FROM hands GROUP BY hand_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate', 'hand_results', hand_id, player_id, count(*)
FROM hand_results GROUP BY hand_id, player_id HAVING count(*) > 1
UNION ALL
SELECT 'no_hand', table_name, hand_id, NULL, count(*)
FROM children ANTI JOIN hands USING (hand_id) GROUP BY table_name, hand_id
UNION ALL
SELECT 'not_seated', table_name, hand_id, player_id, count(*)
FROM children JOIN $distinct_hands USING (hand_id)
WHERE player_id IS NOT NULL AND list_contains(seat_user_ids, player_id) IS NOT TRUE
GROUP BY table_name, hand_id, player_id
