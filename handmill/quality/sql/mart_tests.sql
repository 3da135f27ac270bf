-- The failures of each test of the player statistics.
WITH mart AS (FROM $mart_player_stats),
counts AS (
    SELECT
        (SELECT count(*) FROM (SELECT player_id FROM mart GROUP BY player_id
                               HAVING count(player_id) > 1))
            AS "mart_player_stats player_id unique",
        count(*) FILTER (total_hands < 10) AS "mart_player_stats total_hands expression_is_true",
        count(*) FILTER (aggression_factor < 0)
            AS "mart_player_stats aggression_factor expression_is_true",
        count(if(COLUMNS(['vpip_ratio', 'pfr_ratio', 'threebet_ratio', 'flopcb_ratio',
            'aggression_frequency', 'went_to_showdown_ratio',
            'won_when_saw_flop_ratio', 'won_at_showdown_ratio',
            'flop_seen_ratio', 'turn_seen_ratio', 'river_seen_ratio'])
            NOT BETWEEN 0 AND 1, 1, NULL)) AS 'mart_player_stats \0 expression_is_true',
        count(if(COLUMNS(['player_id', 'total_hands', 'aggression_factor', 'vpip_ratio',
            'pfr_ratio', 'threebet_ratio', 'flopcb_ratio',
            'aggression_frequency', 'went_to_showdown_ratio',
            'won_when_saw_flop_ratio', 'won_at_showdown_ratio',
            'flop_seen_ratio', 'turn_seen_ratio', 'river_seen_ratio',
            'total_profit', 'total_invested', 'avg_profit_per_hand', 'roi']) IS NULL, 1, NULL))
            AS 'mart_player_stats \0 not_null'
    FROM mart)
SELECT * FROM $listed_failures
