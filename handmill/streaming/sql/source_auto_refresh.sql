-- The events of all readable files, counted by capture and type.
SELECT capture_id, api_type_id, count(*) AS events, count(DISTINCT file_id) AS files,
       min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
FROM $source_files_read GROUP BY ALL
