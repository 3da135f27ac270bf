-- The events of each capture, counted by the tests they fail.
SELECT capture_id, reasons, if(reasons = '', 'accepted', 'quarantine') AS destination,
       count(*) AS events
FROM (SELECT capture_id,
             ifnull(string_agg(column_name || ':' || test, ',' ORDER BY column_name || ':' || test)
                        FILTER (fails), '') AS reasons
      FROM $source_verdicts GROUP BY event_id, capture_id)
GROUP BY ALL
