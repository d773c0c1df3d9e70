-- The non-blank lines of the service logs. doc is null unless the line is a whole JSON object.
SELECT dt, hour, app_id, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS doc
FROM text_lines
WHERE kind = 'service' AND regexp_matches(line, '[^ \t]')
