-- The blind levels in use, with table sizes and players.
SELECT game_type, current_blind_lv, sb, bb, ante, count(*) AS hand_count,
       avg(len(seated)) AS avg_seated, count(*) FILTER (len(seated) = 2) AS heads_up_hands,
       len(list_distinct(flatten(list(seated)))) AS players,
       min(start_timestamp) AS first_start, max(start_timestamp) AS last_start
FROM (SELECT *, ifnull([p FOR p IN list_distinct(seat_user_ids) IF p <> -1], []) AS seated
      FROM $distinct_hands)
GROUP BY ALL
