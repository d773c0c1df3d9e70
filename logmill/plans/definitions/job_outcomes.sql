-- Every job that started or ended.
SELECT
    app_id,
    job_id,
    min(submitted_ms) FILTER (event_kind = 'JobStart') AS submitted_ms,
    max(completed_ms) FILTER (event_kind = 'JobEnd') AS completed_ms,
    count(*) FILTER (event_kind = 'JobEnd') > 0 AS ended,
    count(*) FILTER (event_kind = 'JobEnd' AND job_result = 'JobFailed') > 0 AS failed,
    count(*) FILTER (event_kind = 'JobEnd' AND job_result = 'JobSucceeded') > 0 AS succeeded
FROM spark_events
WHERE event_kind IN ('JobStart', 'JobEnd') AND job_id IS NOT NULL
GROUP BY app_id, job_id
