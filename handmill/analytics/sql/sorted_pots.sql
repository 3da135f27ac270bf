-- All pots of each game type and blind level, in big blinds and ascending.
SELECT game_type, current_blind_lv, list(pot ORDER BY pot) AS pots
FROM (SELECT game_type, current_blind_lv, sum(reward_chip) / bb AS pot
      FROM $distinct_hands JOIN $distinct_results USING (hand_id)
      WHERE bb > 0 GROUP BY hand_id, game_type, current_blind_lv, bb)
WHERE pot IS NOT NULL GROUP BY ALL
