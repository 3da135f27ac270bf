-- The hands and players that reach each street.
WITH tables AS (
    SELECT hand_id, game_type,
           ifnull(len([p FOR p IN list_distinct(seat_user_ids) IF p <> -1]), 0)::INT AS seated
    FROM $distinct_hands),
streets AS (
    SELECT game_type, seated, phase, count(DISTINCT hand_id) AS hand_count,
           count(DISTINCT (hand_id, player_id)) FILTER (player_id IS NOT NULL) AS entrants,
           count(DISTINCT (hand_id, player_id))
               FILTER (player_id IS NOT NULL AND action_name = 'FOLD') AS folders
    FROM player_actions JOIN tables USING (hand_id) WHERE phase BETWEEN 0 AND 3 GROUP BY ALL)
SELECT street.*, street.hand_count / before.hand_count AS carried_share
FROM streets AS street LEFT JOIN streets AS before
    ON before.game_type = street.game_type AND before.seated = street.seated
    AND before.phase = street.phase - 1
