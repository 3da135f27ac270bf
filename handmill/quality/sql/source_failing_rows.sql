-- One row per event and source test that it fails.
SELECT event_id, column_name, test, capture_id, api_type_id, bad_value
FROM $source_verdicts WHERE fails
