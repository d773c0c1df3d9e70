SELECT
    app_id,
    count(*) FILTER (NOT ended) AS open_jobs,
    count(*) FILTER (ended) AS ended_jobs,
    count(*) FILTER (failed) AS failed_jobs,
    min(submitted_ms) FILTER (NOT ended) AS oldest_open_ms
FROM job_outcomes
GROUP BY app_id
