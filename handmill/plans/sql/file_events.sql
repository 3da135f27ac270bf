-- The events of the uploaded files, numbered in the order of file and place.
SELECT *, row_number() OVER (ORDER BY file_id, event_index) AS event_id FROM $source_files_read
