-- Each hand's dealt streets followed by its run-out.
SELECT hand_id, len(dealt)::INT AS dealt_cards, ifnull(len(run_out), 0)::INT AS run_out_cards,
       list_concat(dealt, run_out) AS board,
       ifnull(array_to_string(['23456789TJQKA'[c // 4 + 1] || 'shdc'[c % 4 + 1]
           FOR c IN list_concat(dealt, run_out) IF c BETWEEN 0 AND 51], ' '), '') AS board_text
FROM $latest_board_cards
