-- One row per action of an identified hand.
WITH identified AS (SELECT * FROM $stg_hand_events WHERE hand_id IS NOT NULL),
opening AS (
    SELECT DISTINCT ON (hand_id) hand_id, seat_user_ids AS seats, bb AS big_blind
    FROM identified WHERE api_type_id = 303 ORDER BY event_timestamp, event_id),
repaired AS (
    SELECT *, if(next_action_seat = -2, coalesce(lag(phase) OVER hand, 0), phase) AS street
    FROM identified WHERE api_type_id = 304
    WINDOW hand AS (PARTITION BY hand_id ORDER BY event_timestamp, event_id))
SELECT hand_id, event_timestamp, street AS phase,
       row_number() OVER (PARTITION BY hand_id, street ORDER BY event_timestamp, event_id)
           AS action_order,
       if(seat_index >= 0, seats[seat_index + 1], NULL) AS player_id,
       if(action_type >= 0, ['CHECK', 'BET', 'FOLD', 'CALL', 'RAISE', 'ALL_IN'][action_type + 1],
          NULL) AS action_name,
       bet_chip, pot, chip AS player_chip, seat_index, big_blind AS bb
FROM repaired JOIN opening USING (hand_id)
