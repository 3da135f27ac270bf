-- The files named *.json that hold one JSON array of objects, with the list of their events.
SELECT file_id, capture_id, events
FROM (SELECT *, if(json_valid(file_text), file_text, 'null')::JSON AS body,
             json_extract(body, '$$[*]') AS events
      FROM event_files WHERE ends_with(file_path, '.json'))
WHERE json_type(body) = 'ARRAY' AND [e FOR e IN events IF json_type(e) <> 'OBJECT'] = []
  -- DuckDB forgives a comma before a closing bracket, but JSON doesn't.
  AND NOT regexp_matches(regexp_replace(file_text, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[\]}]')
