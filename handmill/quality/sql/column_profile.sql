-- The nulls and the range of every column of the input tables.
WITH documents AS (
    SELECT 'api_events' AS table_name, to_json(t) AS fields FROM api_events AS t
    UNION ALL SELECT 'event_files', to_json(t) FROM event_files AS t
    UNION ALL SELECT 'hands', to_json(t) FROM hands AS t
    UNION ALL SELECT 'player_actions', to_json(t) FROM player_actions AS t
    UNION ALL SELECT 'hand_results', to_json(t) FROM hand_results AS t),
cells AS (
    SELECT table_name, column_name, data_type, fields, fields ->> column_name AS cell
    FROM information_schema.columns LEFT JOIN documents USING (table_name)
    WHERE table_name IN ('api_events', 'event_files', 'hands', 'player_actions', 'hand_results'))
SELECT table_name, column_name, count(fields) AS row_count, count(fields) - count(cell) AS nulls,
       CASE data_type WHEN 'BIGINT' THEN 'value' WHEN 'TIMESTAMP' THEN 'epoch_ms' ELSE 'length' END
           AS measure,
       min(measured) AS least, max(measured) AS greatest
FROM (SELECT *, CASE data_type WHEN 'BIGINT' THEN cell::BIGINT
                               WHEN 'TIMESTAMP' THEN epoch_ms(cell::TIMESTAMP)
                               WHEN 'VARCHAR' THEN length(cell)
                               ELSE json_array_length(cell)::BIGINT END AS measured
      FROM cells)
GROUP BY ALL
