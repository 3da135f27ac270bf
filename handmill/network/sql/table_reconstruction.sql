-- Each hand's table: the least id among the hands it can reach through links.
WITH RECURSIVE known AS (FROM $distinct_hands),
seats AS (
    SELECT hand_id, start_timestamp, end_timestamp, unnest(seat_user_ids) AS player,
           generate_subscripts(seat_user_ids, 1) AS seat
    FROM known),
links AS (
    SELECT unnest([a.hand_id, b.hand_id]) AS hand_id, unnest([b.hand_id, a.hand_id]) AS linked
    FROM seats AS a JOIN seats AS b USING (player, seat)
    WHERE player <> -1
      AND b.start_timestamp BETWEEN a.end_timestamp AND a.end_timestamp + INTERVAL 60 SECOND
    GROUP BY a.hand_id, b.hand_id HAVING count(*) >= 2),
reached(hand_id, origin) AS (
    SELECT hand_id, hand_id FROM known
    UNION
    SELECT linked, origin FROM reached JOIN links USING (hand_id) WHERE origin < linked)
SELECT hand_id, table_id,
       row_number() OVER (PARTITION BY table_id ORDER BY start_timestamp, hand_id) AS hand_number,
       count(*) OVER (PARTITION BY table_id) AS table_hands
FROM known JOIN (SELECT hand_id, min(origin) AS table_id FROM reached GROUP BY ALL) USING (hand_id)
