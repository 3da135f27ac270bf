-- Style and winnings per player and position.
SELECT player_id, position, count(*) AS hand_count, sum(is_vpip)::BIGINT AS vpip_hands,
       sum(is_pfr)::BIGINT AS pfr_hands, sum(won_at_showdown)::BIGINT AS won_hands,
       vpip_hands / hand_count AS vpip_rate, pfr_hands / hand_count AS pfr_rate, overall_vpip_rate,
       sum(ifnull(net_mbb, 0))::BIGINT AS net_mbb
FROM (SELECT *, avg(is_vpip) OVER (PARTITION BY player_id) AS overall_vpip_rate
      FROM $int_player_hands)
LEFT JOIN $hand_ledger USING (hand_id, player_id)
GROUP BY player_id, position, overall_vpip_rate
