-- The actions on the four streets, each with its letter in a betting line.
SELECT *, ifnull(MAP {'CHECK': 'X', 'BET': 'B', 'FOLD': 'F', 'CALL': 'C', 'RAISE': 'R',
                      'ALL_IN': 'A'}[action_name], '?') AS letter
FROM player_actions WHERE phase BETWEEN 0 AND 3
