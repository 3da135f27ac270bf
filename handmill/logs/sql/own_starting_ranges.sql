-- The starting hands that each capture's recording player was dealt and played.
WITH staged AS (SELECT * FROM $stg_hand_events),
dealt AS (
    SELECT capture_id, hand_sequence,
           first(hole_cards ORDER BY event_id) FILTER (api_type_id = 303) AS own,
           first(seat_user_ids ORDER BY event_id) FILTER (api_type_id = 303) AS seats,
           flatten(list(results) FILTER (api_type_id = 306)) AS entries,
           list(seat_index) FILTER (api_type_id = 304 AND action_type IN (1, 3, 4, 5)) AS paying
    FROM staged GROUP BY ALL
    HAVING len(own) = 2 AND own[1] BETWEEN 0 AND 51 AND own[2] BETWEEN 0 AND 51),
owners AS (
    SELECT DISTINCT ON (capture_id) capture_id, player_id
    FROM (SELECT capture_id,
                 unnest(list_distinct([e.user_id FOR e IN entries IF e.hole_cards = own]))
                     AS player_id
          FROM dealt)
    GROUP BY capture_id, player_id ORDER BY count(*) DESC, player_id)
SELECT capture_id,
       '23456789TJQKA'[list_max(own) // 4 + 1] || '23456789TJQKA'[list_min(own) // 4 + 1]
           || if(own[1] // 4 = own[2] // 4, '', if(own[1] % 4 = own[2] % 4, 's', 'o')) AS hand_str,
       player_id, count(*) AS dealt,
       count(*) FILTER (list_contains(paying, list_position(seats, player_id) - 1)) AS played
FROM dealt JOIN owners USING (capture_id)
WHERE list_contains(seats, player_id)
GROUP BY ALL
