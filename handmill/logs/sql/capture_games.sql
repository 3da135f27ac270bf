-- One row per game of each capture.
WITH games AS (
    SELECT DISTINCT capture_id, timestamp_ms AS start_ms,
           dense_rank() OVER (PARTITION BY capture_id ORDER BY timestamp_ms) AS game_number
    FROM api_events WHERE api_type_id = 307 AND timestamp_ms IS NOT NULL)
SELECT games.capture_id, game_number, start_ms,
       min(timestamp_ms) FILTER (api_type_id = 309) AS end_ms,
       count(DISTINCT timestamp_ms) FILTER (api_type_id = 303) AS deals,
       count(DISTINCT timestamp_ms) FILTER (api_type_id = 317) AS blind_raises,
       count(DISTINCT timestamp_ms) FILTER (api_type_id = 301) AS joins,
       max(bb) FILTER (api_type_id = 303) AS max_bb,
       min(if(next_blind_unix_seconds = -1, 'RING_GAME', 'TOURNAMENT')) FILTER (api_type_id = 303)
           AS game_type
FROM api_events
ASOF JOIN games ON api_events.capture_id = games.capture_id AND timestamp_ms >= start_ms
GROUP BY ALL
