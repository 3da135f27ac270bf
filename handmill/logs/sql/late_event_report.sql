-- Freshness, delay and disorder per capture.
SELECT capture_id, count(*) AS events, events - count(timestamp_ms) AS untimed,
       max(loaded_at) AS last_loaded_at, max(delay) AS max_delay_ms,
       count(*) FILTER (delay > 3600000) AS late,
       count(*) FILTER (timestamp_ms < seen) AS out_of_order
FROM (SELECT *, epoch_ms(date_trunc('millisecond', loaded_at)) - timestamp_ms AS delay,
             max(timestamp_ms) OVER (PARTITION BY capture_id ORDER BY loaded_at
                 RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS seen
      FROM api_events)
GROUP BY capture_id
