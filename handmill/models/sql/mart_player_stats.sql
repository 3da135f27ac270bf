-- The statistics of players with ten hands or more. Ratios are rounded in exact integers.
WITH rounded AS (
    SELECT *,
           [if(f[2] = 0, 0,
               sign(f[1]) * sign(f[2])
                   * ((20000::HUGEINT * abs(f[1]) + abs(f[2])) // (2 * abs(f[2]))) / 10000)
            FOR f IN [[vpip_hands, total_hands], [pfr_hands, total_hands],
                      [threebet_hands, total_hands], [flopcb_hands, saw_flop],
                      [aggressive, passive], [aggressive, aggressive + passive],
                      [showdown_hands, saw_flop], [won_flop, saw_flop], [won_hands, showdown_hands],
                      [saw_flop, total_hands], [saw_turn, saw_flop], [saw_river, saw_turn],
                      [won_turn, saw_turn], [won_river, saw_river], [total_profit, total_invested]]
           ] AS free,
           [least(r, 1) FOR r IN free] AS capped
    FROM $player_stat_counts WHERE total_hands >= 10)
SELECT player_id, total_hands, vpip_hands, capped[1] AS vpip_ratio,
       pfr_hands, capped[2] AS pfr_ratio, threebet_hands, capped[3] AS threebet_ratio,
       flopcb_hands, capped[4] AS flopcb_ratio,
       free[5] AS aggression_factor, capped[6] AS aggression_frequency,
       capped[7] AS went_to_showdown_ratio, capped[8] AS won_when_saw_flop_ratio,
       capped[9] AS won_at_showdown_ratio, capped[10] AS flop_seen_ratio,
       capped[11] AS turn_seen_ratio, capped[12] AS river_seen_ratio,
       capped[8] AS won_after_flop_ratio, capped[13] AS won_after_turn_ratio,
       capped[14] AS won_after_river_ratio, total_profit, total_invested,
       total_profit / greatest(result_rows, 1) AS avg_profit_per_hand, free[15] AS roi
FROM rounded
