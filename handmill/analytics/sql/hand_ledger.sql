-- What each seated player put into and took out of each fully logged hand.
SELECT hand_id, player_id, seat_index, start_timestamp, game_type,
       ifnull(ante, 0) + ifnull(sb * (seat_index = sb_seat)::INT, 0)
           + ifnull(bb * (seat_index = bb_seat)::INT, 0) AS forced,
       forced + ifnull(bets, 0) AS invested, ifnull(reward_chip, 0) AS reward,
       reward - invested AS net, 1000 * net // bb AS net_mbb
FROM $seated_players
LEFT JOIN (SELECT hand_id, player_id, sum(bet_chip)::BIGINT AS bets
           FROM player_actions GROUP BY ALL)
    USING (hand_id, player_id)
LEFT JOIN $distinct_results USING (hand_id, player_id)
WHERE bb > 0 AND hand_id IN (SELECT hand_id FROM player_actions)
             AND hand_id IN (SELECT hand_id FROM hand_results)
