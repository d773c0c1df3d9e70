-- The non-blank lines of the metric logs as lists of cells. An empty cell is null.
SELECT
    dt, hour, app_id,
    row_number() OVER (PARTITION BY path ORDER BY line_no) = 1 AS is_header,
    [
        nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
FROM text_lines
WHERE kind = 'metric' AND regexp_matches(line, '[^ \t]')
