-- Steals and folds to them, per player.
WITH cutoffs AS (
    SELECT hand_id, arg_max(seat, ((seat - button_seat) % 6 + 6) % 6) AS cutoff
    FROM hands, range(6) AS seats(seat)
    WHERE seat_user_ids[seat + 1] <> -1 AND (seat - button_seat) % 6 <> 0
    GROUP BY hand_id),
turns AS (
    SELECT a.*, action_name IN ('BET', 'RAISE', 'ALL_IN') AS raises,
           CASE seat_index WHEN button_seat THEN 'BTN' WHEN sb_seat THEN 'SB'
                           WHEN bb_seat THEN 'BB' WHEN cutoff THEN 'CO' END AS position,
           list({raises: raises, position: position}) FILTER (raises OR action_name = 'CALL') OVER (
               PARTITION BY a.hand_id ORDER BY action_order
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS entered
    FROM player_actions AS a JOIN (SELECT DISTINCT * FROM hands) USING (hand_id)
        LEFT JOIN cutoffs USING (hand_id)
    WHERE phase = 0),
spots AS (
    SELECT *, entered IS NULL AND position IN ('CO', 'BTN', 'SB') AS chance,
           len(entered) = 1 AND entered[1].raises AND entered[1].position || '>' || position
               IN ('CO>SB', 'CO>BB', 'BTN>SB', 'BTN>BB', 'SB>BB') AS facing
    FROM turns WHERE player_id IS NOT NULL)
SELECT player_id, count(DISTINCT hand_id) AS hand_count,
       count(DISTINCT hand_id) FILTER (chance) AS chances,
       count(DISTINCT hand_id) FILTER (chance AND raises) AS steals,
       count(DISTINCT hand_id) FILTER (facing) AS faced,
       count(DISTINCT hand_id) FILTER (facing AND action_name = 'FOLD') AS folds,
       steals / greatest(chances, 1) AS steal_rate, folds / greatest(faced, 1) AS fold_rate
FROM spots GROUP BY player_id
