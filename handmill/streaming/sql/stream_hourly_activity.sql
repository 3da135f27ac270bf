-- Traffic and play per hour.
SELECT date_trunc('hour', epoch_ms(timestamp_ms)) AS hour_start, count(*) AS events,
       count(DISTINCT capture_id) AS captures, count(*) FILTER (api_type_id = 303) AS deals,
       count(*) FILTER (api_type_id = 304) AS actions,
       count(*) FILTER (api_type_id = 306) AS result_events,
       ifnull(sum(bet_chip) FILTER (api_type_id = 304), 0)::BIGINT AS chips_bet
FROM api_events WHERE timestamp_ms IS NOT NULL GROUP BY ALL
