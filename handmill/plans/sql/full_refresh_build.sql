-- The player statistics, with the staged tables made from the uploaded files.
WITH api_events AS MATERIALIZED (FROM $file_events),
hands AS MATERIALIZED (FROM $first_dealt_hands),
player_actions AS MATERIALIZED (FROM $stg_player_actions),
hand_results AS MATERIALIZED (FROM $first_loaded_results)
SELECT * FROM $mart_player_stats
