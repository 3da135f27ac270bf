-- One row per hand, player and seat that has both actions and a result.
SELECT hand_id, player_id, seat_index, position, hole_cards, classes.hole_cards_str, hand_str,
       hand_type, hand_category, hand_ranking, starting_stack, final_stack, total_invested,
       if(bb > 0, starting_stack / bb, NULL) AS m_ratio, starting_stack AS effective_stack,
       is_vpip, is_pfr, is_3bet, cbet_flop, fold_to_cbet,
       (reward_chip IS NOT NULL)::INT AS went_to_showdown,
       (reward_chip > 0 IS TRUE)::INT AS won_at_showdown,
       ifnull(reward_chip, 0) AS net_profit, aggression_factor, pressure_index
FROM $seat_positions
JOIN $distinct_results USING (hand_id, player_id)
JOIN $hole_card_classes AS classes USING (hand_id, player_id)
JOIN $player_hand_actions USING (hand_id, player_id)
JOIN $distinct_hands USING (hand_id)
