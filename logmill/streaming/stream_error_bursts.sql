WITH errors AS (
    SELECT app_id, logged_ms, logged_ms - lag(logged_ms) OVER (PARTITION BY app_id ORDER BY logged_ms) AS pause_ms
    FROM head_lines
    WHERE level = 'ERROR'
)
SELECT app_id, min(logged_ms) AS first_ms, max(logged_ms) AS last_ms, count(*) AS error_lines
FROM (SELECT *, count(*) FILTER (pause_ms > 60000) OVER (PARTITION BY app_id ORDER BY logged_ms) AS burst FROM errors)
GROUP BY app_id, burst
