-- What creating, filling, describing, querying and dropping a table of rewards gives.
SELECT * FROM (VALUES
    (1, 'no_rows', NULL), (2, 'no_rows', NULL), (5, 'no_rows', NULL), (6, 'failed', NULL),
    (3, 'rows', '{"col_name":"player_id","data_type":"bigint","comment":null}'),
    (3, 'rows', '{"col_name":"reward_chip","data_type":"bigint","comment":null}')
) AS fixed(statement, status, row_json)
UNION ALL
SELECT 4, 'rows',
       to_json({player_id: player_id, hand_count: count(*), paid: sum(reward_chip)::BIGINT})::TEXT
FROM $distinct_results GROUP BY player_id
