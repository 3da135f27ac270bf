-- Where the per-street and the per-hand flags agree, per player and flag.
WITH by_street AS (
    SELECT hand_id, player_id, flag, max(value) AS street
    FROM (UNPIVOT $int_player_actions ON is_vpip, is_pfr, is_3bet, cbet_flop
          INTO NAME flag VALUE value)
    GROUP BY ALL),
by_hand AS (
    UNPIVOT $player_hand_actions ON is_vpip, is_pfr, is_3bet, cbet_flop INTO NAME flag VALUE hand)
SELECT player_id, flag, count(*) FILTER (street + hand = 2) AS in_both,
       count(*) FILTER (street > hand) AS street_only, count(*) FILTER (street < hand) AS hand_only,
       count(*) FILTER (street + hand = 0) AS in_neither
FROM by_street JOIN by_hand USING (hand_id, player_id, flag)
GROUP BY ALL
