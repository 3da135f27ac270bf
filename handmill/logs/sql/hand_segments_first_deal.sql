-- One row per hand, where only the first deal after a result opens one.
WITH log AS (SELECT * FROM $timed_hand_events),
deals AS (
    SELECT deal.capture_id, deal.event_id, deal.timestamp_ms, result.timestamp_ms AS result_ms
    FROM (FROM log WHERE api_type_id = 303) AS deal
    ASOF LEFT JOIN (FROM log WHERE api_type_id = 306) AS result
        ON deal.capture_id = result.capture_id AND deal.timestamp_ms > result.timestamp_ms),
openers AS (
    SELECT deal.event_id, true AS opens FROM deals AS deal
    ANTI JOIN deals AS other ON other.capture_id = deal.capture_id
        AND other.timestamp_ms > deal.result_ms AND other.timestamp_ms < deal.timestamp_ms),
numbered AS (
    SELECT *, count(opens) OVER (PARTITION BY capture_id ORDER BY timestamp_ms) AS hand_sequence
    FROM log LEFT JOIN openers USING (event_id))
SELECT capture_id, hand_sequence, count(*) AS events,
       count(*) FILTER (api_type_id = 303) AS deals,
       count(*) FILTER (api_type_id = 306) AS result_events,
       min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms,
       first(hand_id ORDER BY timestamp_ms, event_id) FILTER (hand_id IS NOT NULL) AS hand_id
FROM numbered WHERE hand_sequence > 0
GROUP BY capture_id, hand_sequence
