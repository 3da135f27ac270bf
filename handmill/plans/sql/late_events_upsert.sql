-- How the hands of all events differ from the hands of the punctual events.
WITH punctual AS (
    FROM api_events WHERE (loaded_at > epoch_ms(timestamp_ms) + INTERVAL 1 HOUR) IS NOT TRUE),
before AS (WITH api_events AS (FROM punctual) FROM $first_dealt_hands),
after AS (FROM $first_dealt_hands)
SELECT coalesce(before.hand_id, after.hand_id) AS hand_id,
       CASE WHEN before.hand_id IS NULL THEN 'inserted' WHEN after.hand_id IS NULL THEN 'deleted'
            WHEN before IS DISTINCT FROM after THEN 'updated' ELSE 'unchanged' END AS change,
       after.start_timestamp, after.end_timestamp, after.game_type, after.community_cards
FROM before FULL JOIN after ON before.hand_id = after.hand_id
