SELECT
    app_id, job_id, submitted_ms, completed_ms,
    completed_ms - submitted_ms AS duration_ms,
    CASE WHEN failed THEN 'failed' WHEN succeeded THEN 'succeeded' ELSE 'unfinished' END AS status
FROM job_outcomes
