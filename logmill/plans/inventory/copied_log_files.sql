SELECT path, app_id, min(path) OVER (PARTITION BY app_id, lines) AS copy_of, len(lines) AS records, size_bytes
FROM (SELECT path, list(line ORDER BY line) AS lines FROM event_records GROUP BY path)
JOIN event_files USING (path)
QUALIFY path <> copy_of
