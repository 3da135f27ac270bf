-- The true number of hands with each whole-hand betting sequence.
WITH streets AS (
    SELECT hand_id, phase, string_agg(letter, '' ORDER BY action_order) AS letters
    FROM $lettered_actions GROUP BY ALL)
SELECT betting_sequence, count(*) AS hand_count
FROM (SELECT string_agg(letters, '/' ORDER BY phase) AS betting_sequence
      FROM streets GROUP BY hand_id)
GROUP BY betting_sequence
