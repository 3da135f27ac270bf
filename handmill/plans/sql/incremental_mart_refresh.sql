-- How the player statistics of all events differ from those of the punctual events.
WITH punctual AS (
    FROM api_events WHERE (loaded_at > epoch_ms(timestamp_ms) + INTERVAL 1 HOUR) IS NOT TRUE),
before AS (WITH api_events AS (FROM punctual) FROM $logged_player_stats),
after AS (FROM $logged_player_stats)
SELECT coalesce(before.player_id, after.player_id) AS player_id,
       CASE WHEN before.total_hands IS NULL THEN 'inserted'
            WHEN after.total_hands IS NULL THEN 'deleted'
            WHEN before IS DISTINCT FROM after THEN 'updated' ELSE 'unchanged' END AS change,
       before.total_hands AS hands_before, after.* EXCLUDE (player_id)
FROM before FULL JOIN after ON before.player_id IS NOT DISTINCT FROM after.player_id
