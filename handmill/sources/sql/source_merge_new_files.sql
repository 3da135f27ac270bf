-- Per capture: the distinct events before and after the files' events are merged in.
WITH sightings AS (
    SELECT * EXCLUDE (event_id, loaded_at), false AS from_file FROM api_events
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_id, event_index, event_timestamp, api_type), true AS from_file
    FROM $source_files_read),
merged AS (
    SELECT * EXCLUDE (from_file), bool_and(from_file) AS is_new,
           count(*) FILTER (from_file) AS offers
    FROM sightings GROUP BY ALL)
SELECT capture_id, count(*) FILTER (NOT is_new) AS events_before, sum(offers)::BIGINT AS offered,
       count(*) FILTER (is_new) AS inserted, count(*) AS events_after
FROM merged GROUP BY capture_id
