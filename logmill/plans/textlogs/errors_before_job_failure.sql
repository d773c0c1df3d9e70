SELECT
    failure.app_id, job_id, failed_ms,
    count(path) AS error_lines,
    count(DISTINCT path) AS files,
    first(message ORDER BY logged_ms, message) AS first_message
FROM (
    SELECT DISTINCT app_id, job_id, completed_ms AS failed_ms
    FROM spark_events
    WHERE event_kind = 'JobEnd' AND job_result = 'JobFailed' AND job_id IS NOT NULL AND completed_ms IS NOT NULL
) AS failure
LEFT JOIN head_lines AS head
    ON head.app_id = failure.app_id AND level = 'ERROR' AND logged_ms BETWEEN failed_ms - 60000 AND failed_ms
GROUP BY ALL
