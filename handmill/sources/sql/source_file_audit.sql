-- What became of each uploaded file.
SELECT file_id, file_path,
       CASE WHEN NOT ends_with(file_path, '.json') THEN 'ignored'
            WHEN regexp_full_match(ifnull(file_text, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN file_id IN (SELECT file_id FROM $readable_files) THEN 'loaded'
            ELSE 'unreadable' END AS status,
       ifnull(events, 0) AS events, first_ms, last_ms
FROM event_files
LEFT JOIN (SELECT file_id, count(*) AS events, min(timestamp_ms) AS first_ms,
                  max(timestamp_ms) AS last_ms
           FROM $source_files_read GROUP BY file_id) USING (file_id)
