-- The non-blank lines of the event logs. doc is null unless the line is a whole JSON object.
SELECT
    path, dt, hour, app_id, modified_at, line,
    CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS doc
FROM event_log_lines JOIN event_files USING (path)
WHERE regexp_matches(line, '[^ \t]')
