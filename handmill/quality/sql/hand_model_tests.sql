-- The failures of each test of the per-hand table.
WITH summary AS (FROM $int_hands),
counts AS (
    SELECT
        (SELECT count(*) FROM (SELECT hand_id FROM summary GROUP BY hand_id
                               HAVING count(hand_id) > 1))
            AS "int_hands hand_id unique",
        count(if(COLUMNS(* EXCLUDE (community_cards, community_cards_str)) IS NULL, 1, NULL))
            AS 'int_hands \0 not_null',
        count(*) FILTER (game_type IS NOT NULL
            AND (game_type IN (SELECT game_type FROM hands)) IS NOT TRUE)
            AS "int_hands game_type relationships",
        count(*) FILTER (button_seat IS NOT NULL
            AND (button_seat IN (SELECT button_seat FROM hands)) IS NOT TRUE)
            AS "int_hands button_seat relationships",
        count(*) FILTER (sb_seat IS NOT NULL
            AND (sb_seat IN (SELECT sb_seat FROM hands)) IS NOT TRUE)
            AS "int_hands sb_seat relationships",
        count(*) FILTER (bb_seat IS NOT NULL
            AND (bb_seat IN (SELECT bb_seat FROM hands)) IS NOT TRUE)
            AS "int_hands bb_seat relationships",
        count(*) FILTER (active_players < 1 OR active_players > 6)
            AS "int_hands active_players expression_is_true",
        count(*) FILTER (vpip_players < 0 OR vpip_players > active_players)
            AS "int_hands vpip_players expression_is_true",
        count(*) FILTER (pfr_players < 0 OR pfr_players > vpip_players)
            AS "int_hands pfr_players expression_is_true",
        count(*) FILTER (players_at_showdown < 0 OR players_at_showdown > active_players)
            AS "int_hands players_at_showdown expression_is_true",
        count(*) FILTER (winners_at_showdown < 0 OR winners_at_showdown > players_at_showdown)
            AS "int_hands winners_at_showdown expression_is_true",
        count(*) FILTER (winners_count < 1 OR winners_count > active_players)
            AS "int_hands winners_count expression_is_true",
        count(*) FILTER (last_phase < 0 OR last_phase > 3)
            AS "int_hands last_phase expression_is_true",
        count(*) FILTER (total_phases < 1 OR total_phases > 4)
            AS "int_hands total_phases expression_is_true",
        count(*) FILTER (betting_phases < 0 OR betting_phases > total_phases)
            AS "int_hands betting_phases expression_is_true"
    FROM summary)
SELECT * FROM $listed_failures
