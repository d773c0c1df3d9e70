SELECT
    level,
    logger,
    regexp_replace(message, '[0-9]+', '#', 'g') AS signature,
    count(*) AS line_count,
    count(DISTINCT app_id) AS apps,
    min(logged_ms) AS first_ms,
    max(logged_ms) AS last_ms
FROM head_lines
WHERE level IN ('WARN', 'ERROR', 'FATAL')
GROUP BY ALL
