WITH owned AS (
    SELECT path, line_no AS place, line, max(head.line_no) OVER (PARTITION BY path ORDER BY line_no) AS head_no
    FROM text_lines LEFT JOIN head_lines AS head USING (path, line_no)
    WHERE kind = 'container'
)
SELECT
    head.path, line_no, app_id, logged_ms, message,
    string_agg(line, chr(10) ORDER BY place) AS record,
    count(*) FILTER (starts_with(line, chr(9) || 'at ')) AS frames,
    arg_max(line[12:], place) FILTER (starts_with(line, 'Caused by: ')) AS root_cause
FROM head_lines AS head JOIN owned ON owned.path = head.path AND head_no = line_no
WHERE level = 'ERROR'
GROUP BY ALL
