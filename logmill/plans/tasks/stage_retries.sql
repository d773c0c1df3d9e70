SELECT
    app_id,
    stage_id,
    max(stage_attempt_id) AS retries,
    count(*) FILTER (reason = 'FetchFailed') AS fetch_failures,
    count(*) FILTER (stage_attempt_id > 0) AS retry_tasks,
    (sum(wall_ms) FILTER (stage_attempt_id > 0))::BIGINT AS retry_ms,
    retry_ms / nullif(sum(wall_ms), 0) AS share
FROM (SELECT *, greatest(coalesce(finish_ms - launch_ms, 0), 0) AS wall_ms FROM distinct_tasks)
WHERE stage_id IS NOT NULL
GROUP BY app_id, stage_id
HAVING retries > 0
