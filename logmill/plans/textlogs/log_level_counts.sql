SELECT
    app_id,
    logged_ms // 3600000 * 3600000 AS hour_start_ms,
    level,
    count(*) AS line_count,
    count(DISTINCT path) AS files
FROM head_lines
GROUP BY ALL
