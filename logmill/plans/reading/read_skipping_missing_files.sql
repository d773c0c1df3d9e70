SELECT dt, hour, app_id, count(DISTINCT path) AS files_read, count(*) AS line_count
FROM text_lines
WHERE kind = 'container'
GROUP BY ALL
