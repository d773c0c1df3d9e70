SELECT
    regexp_replace(regexp_extract(job_error, '^[^\r\n]*'), '[0-9]+', '#', 'g') AS cause,
    count(DISTINCT (app_id, job_id)) AS jobs,
    count(DISTINCT app_id) AS apps,
    min(completed_ms) AS first_ms,
    max(completed_ms) AS last_ms
FROM spark_events
WHERE event_kind = 'JobEnd' AND job_result = 'JobFailed' AND job_id IS NOT NULL
GROUP BY ALL
