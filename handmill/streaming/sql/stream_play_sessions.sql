-- Each capture's sessions, split by more than thirty minutes of silence.
WITH silences AS (
    SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY capture_id ORDER BY timestamp_ms)
                  AS silence
    FROM api_events WHERE timestamp_ms IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (silence > 1800000)
                  OVER (PARTITION BY capture_id ORDER BY timestamp_ms) AS session
    FROM silences)
SELECT capture_id, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms, count(*) AS events,
       count(*) FILTER (api_type_id = 303) AS deals
FROM numbered GROUP BY capture_id, session
